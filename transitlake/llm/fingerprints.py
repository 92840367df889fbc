"""Document fingerprints from closed syncmers of bytes.

A window of ``WINDOW`` UTF-8 bytes is an anchor if the smallest hash of its
parts of ``PART`` bytes is that of its first or its last part. Whether a window
is chosen depends on its own bytes alone, so the same passage gives the same
anchors in any document and at any place, in any script, with or without
blanks. Of every ``REACH`` windows in a row at least one is an anchor.

Before its first byte a text is taken to have padding that sorts first. The
first ``REACH`` windows are then all anchors, and the shortest texts are
compared in the same way as long ones.

A fingerprint has every anchor with its place, in the order of the text, so it
grows with the text. Two fingerprints are compared by all their anchors.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.store import id_or_last

PART = 8
WINDOW = 23
REACH = WINDOW - PART
RANGE_ROWS, MOST_RANGES = 2_000, 20_000
PADDING = b"\xff" * (WINDOW - 1)  # a byte that UTF-8 never has


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _smallest(part: Column, others: list[Column]) -> Column:
    """Whether no other is smaller; nested so that the first smaller one ends the search."""
    return reduce(lambda rest, other: (part <= other) & rest, others[-2::-1], part <= others[-1])


def _chosen(parts: Column) -> Column:
    """Numbers of the windows that are anchors, from the hashes of all parts."""

    def as_first(part: Column, i: Column) -> Column:
        return F.when(_smallest(part, [F.get(parts, i + j) for j in range(1, REACH + 1)]), i)

    def as_last(part: Column, i: Column) -> Column:
        return F.when(_smallest(part, [F.get(parts, i - j) for j in range(1, REACH + 1)]), i - REACH)

    found = (F.array_compact(F.transform(parts, one)) for one in (as_first, as_last))
    return F.sort_array(F.array_union(*found))


def _anchors(content: Column, start: Column) -> Column:
    """The anchors of ``content``, whose first ``WINDOW`` - 1 bytes are padding or earlier text.

    An anchor is a long with the hash of the window in its upper half and the
    place of the window's last byte in its lower half. The first byte after the
    padding or earlier text has the place ``start``.
    """
    padding_first = F.xxhash64(F.lit(PADDING[:PART])).bitwiseXOR(F.lit(-(2**63)))

    def found(content: Column) -> Column:
        part = lambda at: F.xxhash64(F.substring(content, at, F.lit(PART))).bitwiseXOR(padding_first)
        parts = F.transform(F.sequence(F.lit(1), F.octet_length(content) - (PART - 1)), part)
        window = lambda i: F.hash(F.substring(content, i + 1, F.lit(WINDOW))).cast("long")
        return F.transform(_let(parts, _chosen), lambda i: F.shiftleft(window(i), 32).bitwiseOR((i + start).cast("long")))

    return F.when(F.octet_length(content) < WINDOW, F.array().cast("array<bigint>")).otherwise(_let(content, found))


def _padded(text: Column) -> Column:
    return F.concat(F.lit(PADDING), text.cast("binary"))


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint(text: Column | str) -> Column:
    """All anchors of a text with their places, in text order; a null or empty text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return _anchors(_padded(F.coalesce(text, F.lit(""))), F.lit(0))


def joined(own: Column | str, kept: Column | str, added: Column | str, following: Column | str) -> Column:
    """The fingerprint of ``kept`` followed by ``added``, given those of a text that begins with either.

    Only windows across the joint are searched for anchors.
    """
    own, kept, added, following = (F.col(x) if isinstance(x, str) else x for x in (own, kept, added, following))
    size, raw = F.octet_length(kept), added.cast("binary")
    joint = F.concat(F.substring(_padded(kept), size + 1, F.lit(WINDOW - 1)), F.substring(raw, 1, WINDOW - 1))
    inside = lambda a: (_place(a) >= WINDOW - 1) & (_place(a) < F.octet_length(added))
    moved = F.transform(F.filter(following, inside), lambda a: a + size)
    return F.concat(F.filter(own, lambda a: _place(a) < size), _anchors(joint, size), moved)


def _gap(own: Column, anchor: Column, i: Column) -> Column:
    """The bytes from the anchor before the ``i``-th one, or from the start of the text."""
    return _place(anchor) - F.coalesce(_place(F.get(own, i - 1)), F.lit(-1))


def _steps(own: Column) -> Column:
    """For every anchor one long: its hash, how many equal ones came before, and the bytes since the anchor before it.

    The last four bits have the bytes, ``REACH`` at most. No two are the same.
    """
    steps = F.sort_array(F.transform(own, lambda a, i: a - _place(a) + _gap(own, a, i)))

    def numbered(steps: Column) -> Column:
        new = lambda s, i: F.when((i == 0) | (s != F.get(steps, i - 1)), i)
        starts = F.array_compact(F.transform(steps, new))

        def run(starts: Column) -> Column:
            end = lambda j: F.coalesce(F.get(starts, j + 1), F.size(steps)) - 1
            each = lambda first, j: F.transform(F.sequence(first, end(j)), lambda i: F.get(steps, i) + (i - first).cast("long") * 16)
            return F.flatten(F.transform(starts, each))

        return _let(starts, run)

    return _let(steps, numbered)


def _size(own: Column) -> Column:
    """The bytes of a text, from its fingerprint."""
    return F.coalesce(_place(F.get(own, F.size(own) - 1)) + 1, F.lit(0))


def _likeness(steps_a: Column, size_a: Column, steps_b: Column, size_b: Column) -> Column:
    common = F.aggregate(
        F.array_intersect(steps_a, steps_b), F.lit(0).cast("long"), lambda total, s: total + s.bitwiseAND(F.lit(15))
    )
    return F.when((size_a == 0) & (size_b == 0), 1.0).otherwise(2 * common / (size_a + size_b))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of two texts that lies in passages of both, 0 to 1, from their fingerprints.

    Anchors match one to one if they have the same hash and the same distance
    from the anchor before them, wherever in the texts the passage stands. A
    match counts for the bytes of that distance. Two empty texts are alike (1).
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return _likeness(_steps(a), _size(a), _steps(b), _size(b))


def range_starts(docs: DataFrame) -> list[int]:
    """First ids of ranges with about ``RANGE_ROWS`` rows each, in order; at most ``MOST_RANGES``."""
    rows, least = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    ranges = max(1, min(MOST_RANGES, rows // RANGE_ROWS))
    if ranges == 1:
        return [least] if rows else []
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)
    return sorted({least, *docs.agg(cuts).first()[0]})


def _range_of(doc_id: Column, starts: list[int]) -> Column:
    """Number of the range that holds an id, found in two steps of about the square root of all ranges."""
    step = math.isqrt(len(starts)) + 1
    numbers = lambda own: F.split(F.lit(",".join(map(str, own))), ",").cast("array<bigint>")
    upto = lambda own: F.size(F.filter(own, lambda start: start <= doc_id))
    coarse = (upto(numbers(starts[::step])) - 1) * step
    return coarse + upto(F.slice(numbers(starts), coarse + 1, F.lit(step))) - 1


def beside_next(docs: DataFrame, starts: list[int]) -> DataFrame:
    """``docs`` with the fingerprint of each text as ``print`` and ``steps``, and the next document by doc_id as ``next``.

    Texts are shuffled once, to the range of their id, and fingerprinted once,
    there. The first document of a range is also sent to the range
    before, where it follows the last one; the very first follows the very last.
    """
    own = _range_of(F.col("doc_id"), starts)
    first = F.array_contains(F.split(F.lit(",".join(map(str, starts))), ",").cast("array<bigint>"), F.col("doc_id"))
    row = lambda number, guest: F.struct(number.alias("range"), F.lit(guest).alias("guest"))
    home, before = row(own, False), row(F.pmod(own - 1, F.lit(len(starts))), True)
    rows = docs.select("*", F.inline(F.when(first, F.array(home, before)).otherwise(F.array(home))))
    rows = rows.repartition("range").withColumn("print", fingerprint("text")).withColumn("steps", _steps(F.col("print")))
    # From the last document to the first, so what follows a document has been seen before it.
    order = [F.desc("guest"), F.desc("doc_id"), "text"]
    backwards = Window.partitionBy("range").orderBy(*order)
    complete = ~F.lead(F.struct("guest", "doc_id")).over(backwards).eqNullSafe(F.struct("guest", "doc_id"))
    following = F.last(F.when(F.col("complete"), F.struct("text", "print", "steps")), ignorenulls=True)
    seen = rows.withColumn("complete", complete).withColumn(
        "next", following.over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    )
    return seen.where(~F.col("guest")).drop("range", "guest", "complete")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited text, and how alike they and the next text are.

    The edited text has its last quarter of characters replaced by the first
    ones of the next document, by doc_id. Null texts count as empty; rows
    without doc_id come last and share that place. Where a doc_id is repeated, its last text in
    code-point order stands for it as the next document.
    """
    docs = docs.select(F.col("doc_id").alias("given_id"), id_or_last(), F.coalesce("text", F.lit("")).alias("text"))
    starts = range_starts(docs.select("doc_id"))
    rows = beside_next(docs, starts or [0])
    quarter = F.expr("char_length(text) div 4").cast("int")
    rows = rows.select(
        F.col("given_id").alias("doc_id"), "text", "print", "steps", "next",
        F.left("text", F.char_length("text") - quarter).alias("kept"), F.left("next.text", quarter).alias("added"),
    ).withColumn("edited_print", joined("print", "kept", "added", "next.print"))
    size, edited = _size(F.col("print")), F.col("edited_print")
    return rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.concat("kept", "added").alias("edited"),
        "print",
        "edited_print",
        _likeness(F.col("steps"), size, _steps(edited), _size(edited)).alias("near_edited"),
        _likeness(F.col("steps"), size, F.col("next.steps"), _size(F.col("next.print"))).alias("near_next"),
    )


def fingerprint_job(spark: SparkSession, tables: str) -> DataFrame:
    """How well fingerprints of all ``documents`` recognise a text with its last quarter replaced, and tell the next text apart.

    In the fingerprints, every anchor has nine hexadecimal digits: eight of its hash and one for the bytes
    since the anchor before it.
    """
    found = fingerprint_documents(spark.read.parquet(f"{tables}/documents.parquet"))
    short = lambda own: F.transform(own, lambda a, i: F.shiftright(a, 28).bitwiseAND(~15 & 0xFFFFFFFFF) + _gap(own, a, i))
    text = lambda own: F.array_join(F.transform(short(F.col(own)), lambda a: F.lpad(F.hex(a), 9, "0")), "")
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        text("print").alias("fingerprint"),
        text("edited_print").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
