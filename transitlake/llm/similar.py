"""Documents whose word n-grams overlap by at least a given Jaccard similarity, as connected groups.

The join works on sets of word n-grams ("shingles"):

1. Documents with the same set are one entry from then on.
2. Entries are divided into families of possibly similar ones. Each set has
   band keys, hashes over six of its minhashes; entries with a common key, and
   entries joined to them that way, form a family. There are as many bands as
   make the chance to part two linked sets less than ``MISS``.
3. Inside a family a token-group matrix finds the links: similar entries form
   small groups, each group keeps the union of its tokens, the overlap of a
   query with that union bounds its overlap with every member, and only groups
   whose bound reaches the threshold are opened and compared exactly.
4. Linked entries are joined into components.

Large families are compared in tiles of about ``TILE`` by ``TILE`` entries, or
fewer if they are long, each a group of its own, so no task holds a whole family; a tile returns one row per
entry, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.components import connected
from transitlake.llm.store import NO_ID, id_or_last, in_short_batches, quoted, stored
from transitlake.llm.words import mix, sequence_hashes, word_hashes

MISS = 1e-9
ROWS = 6
TILE = 1024
TILE_TOKENS = 500_000
GROUP = 32
TOKEN_BLOCK = 4096
BATCH_BYTES = 4 << 20


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; A-Z count as small letters.

    A text of fewer than ``words`` words has its whole word sequence as the one
    shingle; a text without words has none.
    """
    hashes, first = word_hashes(texts, fold_case=True)
    shingles = sequence_hashes(hashes, words)
    return [
        np.unique(shingles[i : j - words + 1]) if j - i >= words else sequence_hashes(hashes[i:j], j - i) if j > i else shingles[:0]
        for i, j in zip(first[:-1].tolist(), first[1:].tolist())
    ]


def n_bands(percent: int) -> int:
    """Bands that keep two sets of the threshold similarity together except with probability ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS)))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of band keys per (non-empty) set."""
    tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    random = np.random.default_rng(7)
    keys, work = np.zeros((len(sets), bands), np.uint64), np.empty_like(tokens)
    for band in range(bands):
        for flip, factor in random.integers(0, 1 << 31, (ROWS, 2), dtype=np.uint32):
            np.bitwise_xor(tokens, flip, out=work)
            np.multiply(work, factor * np.uint32(2) + np.uint32(1), out=work)
            np.bitwise_xor(work, work >> np.uint32(16), out=work)
            np.multiply(work, np.uint32(0x7FEB352D), out=work)
            keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(work, starts) + np.uint64(band + 1))
    return keys


def _batches(texts: pa.Array) -> list[pa.Array]:
    """Slices of about ``BATCH_BYTES`` each."""
    out, begin, size = [], 0, 0
    for end, n in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += n or 0
        if size >= BATCH_BYTES or end == len(texts):
            out.append(texts.slice(begin, end - begin))
            begin, size = end, 0
    return out


def set_sketch(text: Column | str, words: int, percent: int) -> Column:
    """Struct of ``n_shingles``, ``set_id`` (a hash of the whole set, null if empty) and ``bands``."""
    fields = [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
    ]

    @F.arrow_udf(T.StructType(fields))
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, ids, bands = [], [], []
        for batch in _batches(texts):
            sets = shingle_sets(batch, words)
            keys = iter(band_keys(full, n_bands(percent)).view(np.int64) if (full := [s for s in sets if len(s)]) else ())
            sizes += [len(s) for s in sets]
            ids += [set_id(s) if len(s) else None for s in sets]
            bands += [next(keys) if len(s) else [] for s in sets]
        columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, [f.name for f in fields])

    return sketch(text)


def set_id(tokens: np.ndarray) -> int:
    """A 64-bit hash of a set of shingle hashes."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))]))[0].astype(np.int64))


def _blocks(sets: list[np.ndarray]):
    """The sets as 0/1 matrices, one for every block of tokens that at least two sets have."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[columns]
    rows, place = rows[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    rows, place = rows[order], place[order]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, TOKEN_BLOCK):
        i, j = np.searchsorted(place, [low, low + TOKEN_BLOCK])
        block = np.zeros((len(sets), min(TOKEN_BLOCK, int(place[-1]) + 1 - low)), np.float32)
        block[rows[i:j], place[i:j] - low] = 1
        yield block


def links_between(queries: list[np.ndarray], members: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, member) of sets with 100 * intersection >= percent * union.

    Members are taken in groups of ``GROUP`` neighbours by size and least token.
    """
    sizes = np.array([len(s) for s in queries]), np.array([len(s) for s in members])
    order = np.lexsort(([s[0] for s in members], sizes[1]))
    groups = [order[at : at + GROUP] for at in range(0, len(order), GROUP)]
    sets = queries + members
    bound = np.zeros((len(queries), len(groups)), np.float32)
    for block in _blocks(sets):
        own, others = block[: len(queries)], block[len(queries) :]
        bound += own @ np.stack([others[group].max(axis=0) for group in groups]).T
    opened = [np.flatnonzero(100 * bound[:, g] >= percent * sizes[0]) for g in range(len(groups))]
    shared = [np.zeros((len(q), len(group)), np.float32) for q, group in zip(opened, groups)]
    for block in _blocks(sets):
        own, others = block[: len(queries)], block[len(queries) :]
        for overlap, asked, group in zip(shared, opened, groups):
            if len(asked):
                overlap += own[asked] @ others[group].T
    found = []
    for overlap, asked, group in zip(shared, opened, groups):
        union = sizes[0][asked][:, None] + sizes[1][group] - overlap
        q, m = np.nonzero(100 * overlap >= percent * union)
        found.append((asked[q], group[m]))
    return np.concatenate([q for q, _ in found]), np.concatenate([m for _, m in found])


def _least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 with links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


MEMBER = "component long, parts int, part int, set_id long, copies long, tokens binary"
MEMBER_NAMES = ["component", "parts", "part", "set_id", "copies", "tokens"]
LINKED = "a long, b long, n_links long"


def _with_tokens(words: int):
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The shingle set as bytes in place of the text; rows whose text is not that of their set are left out."""
        for whole in batches:
            at = 0
            for texts in _batches(whole["text"]):
                rows, at = whole.slice(at, len(texts)), at + len(texts)
                sets = shingle_sets(texts, words)
                own = [len(s) > 0 and set_id(s) == wanted for s, wanted in zip(sets, rows["set_id"].to_pylist())]
                tokens = pa.array([s.tobytes() for s in sets], pa.binary())
                columns = [rows[name] for name in rows.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*columns, tokens], MEMBER_NAMES).filter(pa.array(own, pa.bool_()))

    return replace


def _tile_links(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        """One row per entry of a tile: an entry it is connected with, and the number of documents it is linked to."""
        table = table.sort_by("set_id")
        ids = table["set_id"].to_numpy()
        once = np.diff(ids, prepend=ids[:1] - 1) != 0  # repeated rows bring their set more than once
        table, ids = table.filter(pa.array(once)), ids[once]
        copies = table["copies"].to_numpy()
        sets = [np.frombuffer(raw, np.uint64) for raw in table["tokens"].to_pylist()]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        part = table["part"].to_numpy()
        queries, members = np.flatnonzero(part == low), np.flatnonzero(part == high)
        counts = np.zeros(len(ids), np.int64)
        a = b = np.zeros(0, np.int64)
        if len(queries) and len(members):
            q, m = links_between([sets[i] for i in queries], [sets[i] for i in members], percent)
            a, b = queries[q], members[m]
            a, b = a[a != b], b[a != b]
            np.add.at(counts, a, copies[b])
            if low != high:
                np.add.at(counts, b, copies[a])
        label = _least_reachable(len(ids), a, b)
        keep = counts > 0
        return pa.table({"a": ids[keep], "b": ids[label[keep]], "n_links": counts[keep]})

    return compare


def _row_key(text: str) -> Column:
    """Tells rows apart by doc_id and text; rows without doc_id come last. Only identical rows share a key."""
    return F.struct(id_or_last().alias("id"), F.xxhash64(text).alias("text"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``docs``.

    Two documents are linked when their shingle sets have a Jaccard similarity
    of at least ``percent`` / 100. ``component_id`` is the smallest doc_id
    reachable by links, the own one included; ``n_links`` counts the documents
    linked directly. Null texts and texts without words have no shingles and no
    links. Repeated rows count each; a group in which no row has a doc_id has
    none as ``component_id``.
    """
    return _grouped_rows(docs, words, percent, text).select(
        "doc_id", "n_shingles", F.nullif("first.id", F.lit(NO_ID)).alias("component_id"), "n_links"
    )


def _grouped_rows(docs: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """``doc_id, row, n_shingles, first, n_links``: ``row`` is the key of the row, ``first`` the least one of its group."""
    rows = docs.select("doc_id", _row_key(text).alias("row"), set_sketch(text, words, percent).alias("own"))
    rows = rows.select("doc_id", "row", "own.*")
    rows = stored(rows, "shingle-sketches")
    entries = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("size"),
        F.min("row").alias("first"), F.min_by("bands", "row").alias("bands"),
    )
    entries = stored(entries, "shingle-entries")

    keys = entries.select("set_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    near = keys.join(shared.drop("most"), "key").select(F.col("set_id").alias("a"), F.col("least").alias("b"))
    families = connected(near, "shingle-families")

    families = families.withColumnRenamed("id", "set_id").join(entries.drop("bands"), "set_id")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / TILE, F.sum("size") / TILE_TOKENS)).cast("int")
    parts = families.groupBy("component").agg(parts.alias("parts"))
    part = F.expr("cast(pmod(xxhash64(set_id), parts) as int)").alias("part")
    members = stored(families.join(parts, "component").select("*", part), "shingle-members")

    texts = docs.select(_row_key(text).alias("first"), F.col(text).alias("text"))
    chosen = members.join(texts.hint("merge"), "first")
    chosen = chosen.select("component", "parts", "part", "set_id", "copies", "text").mapInArrow(_with_tokens(words), MEMBER)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = chosen.select("*", other).select(
        "component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set_id", "copies", "tokens"
    )
    links = tiles.groupBy("component", "low", "high").applyInArrow(_tile_links(percent), LINKED)
    links = stored(links, "shingle-links")

    counts = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n_links").alias("linked"))
    joined = connected(links, "shingle-components").select(F.col("id").alias("set_id"), "component")
    entries = entries.select("set_id", "copies", "first").join(joined, "set_id", "left").join(counts, "set_id", "left")
    group, links = F.coalesce("component", "set_id"), F.coalesce("linked", F.lit(0)) + F.col("copies") - 1
    entries = stored(entries.select("set_id", group.alias("component"), "first", links.alias("n_links")), "shingle-groups")
    least = entries.groupBy("component").agg(F.min("first").alias("first"))
    entries = entries.drop("first").join(least, "component").select("set_id", "first", "n_links")
    return rows.join(entries, "set_id", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("first", "row").alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """``docs`` with one document of every group of similar ones, that with the smallest doc_id; all columns stay.

    Rows are told apart by doc_id and text, so texts that share a doc_id are
    judged each on its own. Rows that repeat both stay or go together.
    """
    groups = _grouped_rows(docs, words, percent, text)
    dropped = groups.where("first <> row").select(F.col("row").alias("dropped")).distinct()
    return docs.join(dropped.hint("merge"), _row_key(text) == dropped["dropped"], "left_anti").select(*map(quoted, docs.columns))


def similar_documents_job(spark: SparkSession, tables: str, words: int = 3, percent: int = 90) -> DataFrame:
    """Groups of near-identical documents in the whole ``documents`` table, by shingles of three words."""
    in_short_batches(spark)
    return similar_groups(spark.read.parquet(f"{tables}/documents.parquet"), words, percent)
