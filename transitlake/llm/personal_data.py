"""Personal data left in texts: e-mail and IP addresses, payment cards, phone and bank account numbers.

Each kind of data has a regular expression that proposes places, a check that
confirms them (the Luhn sum of a card, the remainder by 97 of an account
number, the number of digits of a phone) and words that make it likelier or
less likely if they stand nearby. Kinds with a strict form are always reported,
and the words only move their score; phone numbers without country code look
like many other numbers and are reported only where a word speaks for them.

Everything is an expression of Spark SQL on one row: texts are never shuffled
and no Python runs in the tasks. The expressions take time in proportion to the
text, also on long runs of letters or digits: a name or number is tried from its
first character only, and repetitions don't backtrack. Places are in code
points, ends exclusive. Null and empty texts have no spans; rows and columns of
the table play no part, so repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters looked at on each side of a place for words that speak for or against it.
NEARBY = 40
#: A kind without a strict form is reported from this score on.
LEAST_SCORE = 0.5
WORD_WEIGHT = 0.3

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_AGAINST_NUMBERS = "order|invoice|version|serial|isbn|build|bestellung|commande|pedido"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_holds(found: Column) -> Column:
    """13 to 19 digits whose Luhn sum is right."""
    return _let(_digits(found), lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))


def account_holds(found: Column) -> Column:
    """An account number that leaves 1 when divided by 97, country and check digits moved to the end."""
    text = F.replace(found, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(text, F.lit(5)), F.substring(text, 1, 4))
    digits = F.array_join(F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10)), "")
    step = lambda rest, d: (rest * 10 + d.cast("int")) % 97
    return F.aggregate(F.filter(F.split(digits, ""), lambda d: d != ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: where it may be, what confirms it, and which words speak for and against it.

    Texts without ``mark`` are not searched for it. Patterns begin with the
    cheapest test that rules out most places.
    """

    name: str
    pattern: str
    holds: Callable[[Column], Column]
    score: float
    strict: bool
    words_for: str
    words_against: str = "(?!)"
    mark: str = ""


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.7, True, "mail|contact|write|schreib|kontakt|contacto", mark="@",
    ),
    Kind(
        "ip",
        r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: found.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}\z"),
        0.5, True, r"\bip\b|address|host|server|login|adresse|dirección", _AGAINST_NUMBERS,
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9]){12,}+", luhn_holds,
        0.6, True, "card|visa|credit|carte|karte|tarjeta", _AGAINST_NUMBERS,
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(9, 15),
        0.6, True, r"phone|\btel|call|mobile|fax|tél|appel|anruf|llama", mark="+",
    ),
    Kind(
        "account",
        r"(?=[A-Z]{2}[0-9])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        account_holds, 0.8, True, "iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "local_phone",
        r"(?=[0-9(])(?<![0-9+(][\x20.-]?)(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3}[\x20.-]?[0-9]{3,4}(?![\x20.-]?[0-9])",
        lambda found: F.length(_digits(found)).between(8, 11),
        0.3, False, r"phone|\btel|call|mobile|fax|tél|appel|anruf|llama", _AGAINST_NUMBERS,
    ),
)
#: Kinds of plain form, in the order in which they are reported and counted.
BASE_KINDS = ("email", "ip", "card", "phone")


def running_totals(steps: Column) -> Column:
    """The sums of the first one, two, three … numbers of an array.

    Stretches of about the square root of its length are summed first, so a
    text with very many places doesn't cost the square of their number.
    """
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)

    def of(steps: Column, width: Column) -> Column:
        heads = F.transform(
            F.sequence(F.lit(0), F.size(steps), width), lambda i: total(F.slice(steps, F.lit(1), i))
        )
        within = lambda i: F.slice(steps, i - i % width + 1, i % width + 1)
        return _let(heads, lambda h: F.transform(steps, lambda _, i: F.get(h, F.floor(i / width)) + total(within(i))))

    return _let(steps, lambda s: _let(F.ceil(F.sqrt(F.size(s) + 1)).cast("int"), lambda width: of(s, width)))


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed places of one kind, in order."""
    pattern = F.lit(kind.pattern)

    def placed(found: Column, between: Column) -> Column:
        steps = F.transform(
            found,
            lambda _, i: F.length(F.get(between, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0),
        )

        def span(start: Column, i: Column) -> Column:
            own = F.get(found, i)
            near = F.lower(
                F.concat_ws("\n", F.right(F.get(between, i), F.lit(NEARBY)), F.left(F.get(between, i + 1), F.lit(NEARBY)))
            )
            weight = lambda words: F.when(near.rlike(words), F.lit(WORD_WEIGHT)).otherwise(F.lit(0.0))
            score = F.lit(kind.score) + weight(kind.words_for) - weight(kind.words_against)
            return F.struct(
                F.lit(kind.name).alias("kind"), start.cast("int").alias("start"),
                (start + F.length(own)).cast("int").alias("end"), F.round(score, 2).alias("score"), own.alias("found"),
            )

        kept = F.filter(F.transform(running_totals(steps), span), lambda s: kind.holds(s["found"]))
        if not kind.strict:
            kept = F.filter(kept, lambda s: s["score"] >= LEAST_SCORE)
        return F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score")]))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return _let(
        F.when(F.contains(text, F.lit(kind.mark)), F.regexp_extract_all(text, pattern, F.lit(0))).otherwise(F.array()),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            _let(F.split(text, pattern, -1), lambda between: placed(found, between))
        ),
    )


def personal_data(text: Column | str) -> Column:
    """All personal data of a text: an array of (kind, start, end, score), by kind as in ``KINDS``, then by place."""
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.concat(*[_spans(whole, kind) for kind in KINDS])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts of the base kinds, a digest of their places, and all places as text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = docs.select("doc_id", personal_data("text").alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
