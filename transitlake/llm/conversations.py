"""Repair of conversations: find faulty messages and the cheapest edits that restore the order of roles.

A sound conversation is empty, or a system message if there is one and then
user and assistant in turns, user first and assistant last. Every message is kept
(K), given the other of these roles (R) or deleted (D), and empty user or
assistant messages may be inserted (I). The letters of all edits in order are
the audit of a conversation. Of the cheapest audits the first by ASCII is taken.

Spark puts the messages in order and reduces each one to two letters, its role
and its fault. Only these letters reach Python, a short text per conversation,
where the cheapest audit is found message by message. Audits that are still in
the race share their beginnings as linked nodes. A node knows its ancestors 1,
2, 4, 8, … edits back and a rolling hash of its whole audit, so two audits of
equal cost are compared by searching for the end of their common beginning;
equal hashes are verified letter by letter.

Odd rows: a missing role fits nowhere, a missing text is blank, messages without
``turn`` come first, ties in ``turn`` go by role and text, repeated rows are
duplicates, and rows without ``conv_id`` form one conversation. Other columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = "\t\n\x0b\x0c\r "
#: Roles by their first letter, as inserted and reassigned messages get them.
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

REROLE, DELETE, INSERT, LEFT_TRUNCATED = 3, 4, 3, 3
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
SOUND_ENDS = (START, AFTER_ASSISTANT)
PRIME, BASE = (1 << 61) - 1, 1_000_003
TEXTS = T.ArrayType(T.StringType())
FOUND = T.StructType().add("cost", T.LongType()).add("edits", TEXTS).add("roles", TEXTS)


class Audit:
    """The edits so far: the last one, linked to the audit before it."""

    __slots__ = ("letter", "role", "size", "hash", "back")

    def __init__(self, letter: str = "", role: str = "", before: Audit | None = None):
        self.letter, self.role = letter, role
        self.size = before.size + 1 if before else 0
        self.hash = (before.hash * BASE + ord(letter)) % PRIME if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = tuple(back)

    def first(self, size: int) -> Audit:
        """The audit of the first ``size`` edits."""
        own = self
        while own.size > size:
            own = own.back[(own.size - size).bit_length() - 1]
        return own

    def edits(self) -> list[tuple[str, str]]:
        own, out = self, []
        while own.size:
            out.append((own.letter, own.role))
            own = own.back[0]
        return out[::-1]


def _same(a: Audit, b: Audit) -> bool:
    """Whether two audits of equal size have the same letters."""
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_before(a: Audit, b: Audit) -> bool:
    """Whether the letters of ``a`` come before those of ``b`` by ASCII."""
    size = min(a.size, b.size)
    x, y = a.first(size), b.first(size)
    if _same(x, y):
        return a.size < b.size
    for k in reversed(range(len(x.back))):
        if k < len(x.back) and not _same(x.back[k], y.back[k]):
            x, y = x.back[k], y.back[k]
    return x.letter < y.letter


def _offer(best: dict, state: int, cost: int, letter: str, role: str, before: Audit) -> bool:
    """Note a way to reach ``state`` if it is cheaper than the known one, or as cheap and first by ASCII."""
    known = best.get(state)
    if known and known[0] < cost:
        return False
    audit = Audit(letter, role, before)
    if known and known[0] == cost and not comes_before(audit, known[1]):
        return False
    best[state] = (cost, audit)
    return True


def _with_inserts(best: dict) -> dict:
    """``best`` after any number of inserted messages."""
    open_ = list(best)
    while open_:
        state = open_.pop()
        cost, audit = best[state]
        for role in ROLES:
            after = NEXT.get((state, role))
            if after is not None and _offer(best, after, cost + INSERT, "I", role, audit):
                open_.append(after)
    return best


@lru_cache(maxsize=1 << 14)
def cheapest_audit(messages: str) -> tuple[int, list[str], list[str]]:
    """Cost, edits and new roles for messages given as two letters each: role, and fault or ``-``.

    The edits and roles are one text per message. Inserted messages stand with the message
    after them, or with the last one.
    """
    best = _with_inserts({START: (0, Audit())})
    for role, fault in zip(messages[::2], messages[1::2]):
        after: dict = {}
        for state, (cost, audit) in best.items():
            _offer(after, state, cost + DELETE, "D", "-", audit)
            if fault in "bd":
                continue
            cost += LEFT_TRUNCATED * (fault == "t")
            if (state, role) in NEXT:
                _offer(after, NEXT[state, role], cost, "K", role, audit)
            for other in ROLES:
                if (state, other) in NEXT:
                    _offer(after, NEXT[state, other], cost + REROLE, "R", other, audit)
        best = _with_inserts(after)
    cost, audit = None, None
    for state in SOUND_ENDS:
        if state in best and (cost is None or best[state][0] < cost
                              or best[state][0] == cost and comes_before(best[state][1], audit)):
            cost, audit = best[state]
    edits, roles = [""], [""]
    for letter, role in audit.edits():
        if edits[-1].strip("I") and (letter != "I" or len(edits) < len(messages) // 2):
            edits.append("")
            roles.append("")
        edits[-1] += letter
        roles[-1] += role
    return cost, edits, roles


@F.arrow_udf(FOUND)
def _audits(messages: pa.Array) -> pa.Array:
    cost, edits, roles = zip(*map(cheapest_audit, messages.to_pylist()))
    texts = pa.list_(pa.string())
    return pa.StructArray.from_arrays(
        [pa.array(cost, pa.int64()), pa.array(edits, texts), pa.array(roles, texts)], ["cost", "edits", "roles"]
    )


def ordered_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``n``, their number in the conversation from 1, their ``fault`` and how they follow the one before.

    The first fault counts: ``b`` blank, ``d`` duplicate (role and text seen
    before in the conversation), ``t`` truncated (no full stop, exclamation or
    question mark at the end), else ``-``. Texts move once, to their conversation.
    """
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conversation", "role", "text").orderBy("n")
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS)), F.lit(1))
    initial = F.left(F.coalesce("role", F.lit("")), F.lit(1))
    rows = messages.select(F.struct("conv_id").alias("conversation"), "turn", "role", "text")
    rows = rows.withColumn("n", F.row_number().over(in_order)).withColumn("initial", initial)
    before = lambda c: F.lag(c).over(in_order)
    rows = rows.withColumns({
        "illegal": (F.col("n") > 1) & ~F.concat(before("initial"), "initial").isin(*LEGAL_PAIRS),
        "new_turn": F.col("turn").isNotNull() & ~before("turn").eqNullSafe(F.col("turn")),
    })
    fault = (
        F.when(end == "", "b").when(F.row_number().over(alike) > 1, "d").when(~end.isin(".", "!", "?"), "t").otherwise("-")
    )
    return rows.withColumn("fault", fault)


def conversation_audits(ordered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_messages`: its faults, the cost of the repair and the edits.

    ``gaps`` is the number of turns missing between the first and the last.
    """
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    count = lambda fault: F.count_if(F.col("fault") == fault)
    found = ordered.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.count_if("illegal").alias("illegal"),
        F.array_sort(F.collect_list(F.struct("n", F.concat(role, "fault").alias("letters")))).alias("messages"),
    )
    found = found.withColumn("audit", _audits(F.array_join("messages.letters", "")))
    return found.select(
        "conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "audit.cost",
        F.array_join("audit.edits", "").alias("audit"), "audit.edits", "audit.roles",
    )


def repaired_messages(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The messages that stay, reassigned and inserted ones included: ``conversation, n, part, edit, turn, role, text``.

    ``n`` and ``part`` give their order. Inserted messages have an empty text and no turn.
    """
    at = lambda c: F.get(c, F.col("n") - 1)
    own = ordered.join(audits.select("conversation", "edits", "roles"), "conversation").select(
        "conversation", "n", "turn", "role", "text", at("edits").alias("edits"), at("roles").alias("roles")
    )
    letters = lambda c: F.split(c, "")
    parts = own.select(
        "conversation", "n", "turn", "role", "text",
        F.posexplode(F.arrays_zip(letters("edits").alias("edit"), letters("roles").alias("role"))).alias("part", "new"),
    ).where(F.col("new.edit").isin("K", "R", "I"))
    given = F.when(F.col("new.role") == "u", ROLES["u"]).otherwise(ROLES["a"])
    inserted = F.col("new.edit") == "I"
    return parts.select(
        "conversation", "n", "part", F.col("new.edit").alias("edit"),
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.when(F.col("new.edit") == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
