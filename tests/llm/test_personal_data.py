"""Personal data found by Spark expressions against plain regular expressions, on texts made up here."""

from __future__ import annotations

import random
import re

from transitlake.llm.personal_data import BASE_KINDS, personal_data

DIGITS = re.compile("[^0-9]")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(DIGITS.sub("", m)) <= 19 and luhn(DIGITS.sub("", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(DIGITS.sub("", m)) <= 15),
}
# Made-up pieces of addresses and numbers; the card number is a public test number.
PIECES = ["@", "a.b", "x", "é", "😀", "1", "22", "333", "0256", "0", ".", "-", " ", "+", "(", ")", "4111111111111111",
          "4111 1111 1111 1111", "_", "%", "a@b.c", "1.2.3.4", "\n", "+48 22 123 45 67"]


def found_in(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    return {r["i"]: r["found"] for r in rows.select("i", personal_data("text").alias("found")).collect()}


def test_equals_plain_regular_expressions(spark):
    random.seed(11)
    texts = ["".join(random.choices(PIECES, k=random.randint(0, 50))) for _ in range(3000)]
    texts += [None, "", "a@b.cc " * 3000, "a@" + "b." * 30_000 + "c"]
    for i, spans in found_in(spark, texts).items():
        own = [(kind, m.start(), m.end()) for kind, (rule, holds) in RULES.items()
               for m in re.finditer(rule, texts[i] or "") if holds(m[0])]
        assert [(s["kind"], s["start"], s["end"]) for s in spans if s["kind"] in BASE_KINDS] == own


def test_long_runs_without_personal_data(spark):
    assert not any(found_in(spark, ["z" * 300_000 + " @", "1" * 300_000, "300." * 50_000, "+1" + "(" * 100_000]).values())


def test_checksums_and_words_nearby(spark):
    # Made-up numbers and the published example of an account number.
    texts = ["pay to DE89 3704 0044 0532 0130 00 now", "pay to DE88 3704 0044 0532 0130 00 now",
             "call 022 555-1234", "order 022 555-1234", "my card is 4111111111111111", "order 4111111111111111"]
    found = found_in(spark, texts)
    assert [[s["kind"] for s in found[i]] for i in range(6)] == [["account"], [], ["local_phone"], [], ["card"], ["card"]]
    assert texts[0][found[0][0]["start"]:found[0][0]["end"]] == "DE89 3704 0044 0532 0130 00"
    assert found[4][0]["score"] > found[5][0]["score"]
