"""Passages that repeat an earlier document, found with compressed full-text indexes.

A window is ``LENGTH`` consecutive words. A word is removed if a window that
covers it also occurs in a document with a smaller doc_id.

A window's anchor is its five-word sequence with the smallest hash, so equal
windows have equal anchors wherever they occur. Consecutive windows with the same
anchor form a segment. Segments, not documents, are divided into shards, by
anchor: all places where a window can occur again are in its own shard, and
each document meets only the shards it has a segment in. Anchors found in one
document only are left out from the start.

Each shard holds an FM-index over its distinct segments: the Burrows-Wheeler
transform of their words in a wavelet tree of packed bits. Every window is
searched backwards, word by word, until no second occurrence is left; the words
matched are its matching statistic, and the windows that reach ``LENGTH`` and
have an earlier document in their interval are reported.

Documents with identical texts and identical segments are combined before they
are indexed. The windows of anchors with more than ``CROWDED`` occurrences
are segments of their own, sharded by their whole content, so a passage shared
by a large part of all documents spreads over all shards. Words and sequences
are compared by hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.store import id_or_last, in_short_batches, stored
from transitlake.llm.words import sequence_hashes, word_hashes

LENGTH = 13
ANCHOR = 5
CROWDED = 1000
SHARD_SEGMENTS = 10_000
BATCH_BYTES = 4 << 20
WHOLE = -1


def _batches(texts: pa.Array) -> list[tuple[int, int]]:
    """(first, number) of slices of about ``BATCH_BYTES`` each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // BATCH_BYTES
    cuts = np.flatnonzero(np.diff(sizes, prepend=0)) if len(sizes) else []
    edges = np.unique([0, *cuts, len(texts)])
    return [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:])]


def window_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a batch: word hashes, first word per text, then per window its start, text and anchor place."""
    words, first = word_hashes(texts)
    grams = sequence_hashes(words, ANCHOR)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    n = max(0, len(words) - LENGTH + 1)
    starts = np.flatnonzero(text_of[:n] == text_of[LENGTH - 1 :]) if n else np.zeros(0, np.int64)
    least, place = grams[starts], starts.copy()
    for j in range(1, LENGTH - ANCHOR + 1):
        other = grams[starts + j]
        less = other < least
        least[less] = other[less]
        place[less] = starts[less] + j
    return words, first, starts, text_of[starts], place


@F.arrow_udf(T.ArrayType(T.LongType()))
def anchors_of(texts: pa.Array) -> pa.Array:
    """The distinct anchors of each text; none for null and for fewer than ``LENGTH`` words."""
    out = []
    for at, n in _batches(texts):
        words, _, _, owner, place = window_anchors(texts.slice(at, n))
        new = np.flatnonzero(np.diff(place, prepend=-1))
        hashes, owner = sequence_hashes(words, ANCHOR)[place[new]].view(np.int64), owner[new]
        edges = np.searchsorted(owner, np.arange(n + 1))
        out += [np.unique(hashes[i:j]) for i, j in zip(edges[:-1], edges[1:])]
    return pa.array(out, pa.list_(pa.int64()))


SEGMENT = T.StructType(
    [
        T.StructField("shard_key", T.LongType()),
        T.StructField("segment", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()),
        T.StructField("words", T.BinaryType()),
    ]
)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every (start, size), one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


@F.arrow_udf(T.ArrayType(SEGMENT))
def segments_of(texts: pa.Array, shared: pa.Array, crowded: pa.Array) -> pa.Array:
    """The segments of each text whose anchor is in ``shared``; single windows where it is in ``crowded``."""
    out = []
    for at, n in _batches(texts):
        words, first, starts, owner, place = window_anchors(texts.slice(at, n))
        anchor = sequence_hashes(words, ANCHOR)[place].view(np.int64)
        wanted = np.isin(anchor, shared.slice(at, n).flatten().to_numpy())
        starts, owner, place, anchor = starts[wanted], owner[wanted], place[wanted], anchor[wanted]
        single = np.isin(anchor, crowded.slice(at, n).flatten().to_numpy())
        begins = np.flatnonzero(single | (np.diff(place, prepend=-1) != 0))
        sizes = np.diff(begins, append=len(starts)) + LENGTH - 1
        low, key = starts[begins], anchor[begins]
        picked = words[_spread(low, sizes)]
        ids = (picked >> np.uint64(32)).astype("<u4")
        edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        places = _spread(np.zeros(len(sizes), np.int64), sizes).astype(np.uint64)
        mixed = (picked ^ (places * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        segment = (np.add.reduceat(mixed, edges[:-1]) if len(sizes) else mixed).view(np.int64)
        key = np.where(single[begins], segment, key)
        data = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(edges * 4), pa.py_buffer(ids)])
        columns = [
            pa.array(key), pa.array(segment), pa.array((low - first[owner[begins]]).astype(np.int32)),
            pa.array(sizes.astype(np.int32)), data.cast(pa.binary()),
        ]
        rows = pa.StructArray.from_arrays(columns, SEGMENT.names)
        out.append(pa.ListArray.from_arrays(np.searchsorted(owner[begins], np.arange(n + 1)).astype(np.int32), rows))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct([])))


class FMIndex:
    """Backward search for word sequences of up to ``LENGTH`` words in a text of small integers.

    Symbol 0 parts the segments and matches nothing. Suffixes are sorted by
    their first ``LENGTH`` symbols, which is all that a search needs.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank, step = text.astype(np.int64), 1
        for step in (1, 2, 4, LENGTH - 8):
            later = np.zeros(n, np.int64)
            later[: n - step] = rank[step:]
            _, rank = np.unique(rank * (n + int(text.max()) + 2) + later, return_inverse=True)
        self.suffixes = np.argsort(rank, kind="stable")
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text))])
        symbols = text[self.suffixes - 1]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(-n % 64 + 64, bool)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a place of the transform, plus where the symbol starts in the last level."""
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that begin with a symbol followed by what the given intervals stand for."""
        start = self._rank(symbols, np.zeros_like(low))
        base = self.less[symbols] - start
        return base + self._rank(symbols, low), base + self._rank(symbols, high)


def repeated_windows(text: np.ndarray, docs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which windows, given by their last places in ``text``, also occur in a smaller document.

    ``docs`` has the document of every place. A search stops as soon as the window is alone in its interval.
    """
    index = FMIndex(text)
    open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    for matched in range(LENGTH):
        low, high = index.extend(text[ends[open_] - matched], low, high)
        several = high - low > 1
        open_, low, high = open_[several], low[several], high[several]
    found = np.zeros(len(ends), bool)
    if len(open_):
        lows, which = np.unique(low, return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[which] = high
        edges = np.stack([lows, highs], axis=1).ravel()
        least = np.minimum.reduceat(np.append(docs[index.suffixes], np.iinfo(np.int64).max), edges)[::2]
        found[open_] = least[which] < docs[ends[open_]]
    return found


FOUND = "segment long, first_id long, spans array<struct<start:int,stop:int>>"


def search_shard(table: pa.Table) -> pa.Table:
    """For every distinct segment of a shard, the word spans that occur in an earlier document."""
    sizes, first_id = table["n_words"].to_numpy().astype(np.int64), table["first_id"].to_numpy()
    words = np.frombuffer(b"".join(table["words"].to_pylist()), "<u4")
    _, symbols = np.unique(words, return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    text = np.zeros(int((sizes + 1).sum()), np.int64)
    text[_spread(starts, sizes)] = symbols + 1
    windows = sizes - LENGTH + 1
    ends = _spread(starts + LENGTH - 1, windows)
    hit = ends[repeated_windows(text, np.repeat(first_id, sizes + 1), ends)]
    new = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
    begin, stop = hit[new] - LENGTH + 1, hit[np.append(new[1:], len(hit)) - 1] + 1 if len(new) else hit
    owner = np.searchsorted(starts, begin, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((begin - starts[owner]).astype(np.int32)), pa.array((stop - starts[owner]).astype(np.int32))], ["start", "stop"]
    )
    lists = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32), spans)
    return pa.table({"segment": table["segment"], "first_id": table["first_id"], "spans": lists})


KEPT = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]
)


@F.arrow_udf(KEPT)
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Number of words, number in the spans, and the other words joined by one blank."""
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        words = (text or "").encode().split()
        n = len(words)
        if own:
            keep = np.ones(n, bool)
            for span in own:
                if span["stop"] != WHOLE:
                    keep[span["start"] : span["stop"]] = False
                elif n >= LENGTH:
                    keep[:] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        rows.append((n, n - len(words), b" ".join(words).decode()))
    n, removed, kept = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], KEPT.names
    )


def without_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    ``kept`` has the words that no earlier document repeats in a window of
    ``LENGTH`` words, joined by one blank. Rows that share a doc_id are never
    earlier than one another. Null texts have no words. Rows without doc_id come
    after all others.
    """
    docs = docs.select(F.col("doc_id").alias("given_id"), id_or_last(), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = docs.select("doc_id", F.explode(anchors_of("text")).alias("anchor"))
    shared = pairs.groupBy("anchor").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count(F.lit(1)).alias("places")
    )
    shared = stored(shared.where("least < most").select("anchor", "places"), "passage-anchors")
    shards = max(1, (shared.agg(F.sum(F.least("places", F.lit(CROWDED)))).first()[0] or 0) // SHARD_SEGMENTS)
    crowded = F.when(F.col("places") > CROWDED, F.col("anchor"))
    marked = pairs.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(crowded).alias("crowded")
    )
    marked = stored(marked, "passage-documents")

    text_id = F.xxhash64("text").alias("text_id")
    found = docs.join(marked, "doc_id").select("doc_id", text_id, F.explode(segments_of("text", "shared", "crowded")).alias("own"))
    distinct = found.select("doc_id", "own.*").groupBy("segment").agg(
        F.min("doc_id").alias("first_id"), F.first("shard_key").alias("shard_key"), F.first("n_words").alias("n_words"), F.first("words").alias("words")
    )
    distinct = distinct.withColumn("shard", F.expr(f"pmod(shard_key, {shards}L)"))
    searched = distinct.groupBy("shard").applyInArrow(search_shard, FOUND)
    searched = stored(searched, "passage-segments")

    places = found.select("doc_id", "text_id", "own.segment", "own.start", "own.n_words")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("stop")))
    spans = places.join(searched, "segment").select(
        "doc_id", "text_id", "start", F.explode(F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(F.col("spans"))).alias("span")
    )
    spans = spans.select("doc_id", "text_id", (F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.stop")).alias("stop"))

    texts = stored(docs.select("doc_id", text_id, F.octet_length("text").alias("n_bytes")), "passage-texts")
    firsts = texts.groupBy("text_id", "n_bytes").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    copies = texts.join(firsts, ["text_id", "n_bytes"]).where("doc_id > least")
    spans = spans.unionByName(copies.select("doc_id", "text_id", F.lit(0).alias("start"), F.lit(WHOLE).alias("stop")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("text_id", "start", "stop")).alias("spans"))

    own = F.transform(F.filter("spans", lambda s: s["text_id"] == F.xxhash64("text")), lambda s: F.struct(s["start"], s["stop"]))
    rows = docs.join(spans, "doc_id", "left").select(F.col("given_id").alias("doc_id"), without_spans("text", own).alias("own"))
    return rows.select("doc_id", "own.*")


def passage_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Remove from all ``documents`` the passages of 13 words or more that an earlier document has; digest of the rest."""
    in_short_batches(spark)
    found = without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
