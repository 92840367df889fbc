"""Hard negatives: for an anchor and its nearest rows of the same label, near rows of other labels.

Rows are compared by the inner product of their vectors, scaled to whole numbers
so that equal scores are equal everywhere. A negative must score within a window
below the positive it stands beside: near enough to be hard, but not so near that
it is probably a positive with a wrong label.

Anchors are joined to spanning trees of short edges. Walking a tree from its root,
a candidate's score at an anchor lies within edge length times vector length of
its score at the anchor before, so only candidates whose range meets the windows
of an anchor are scored again. The bounds never change a result.

The table stays where it is: anchors are sent to it in blocks of at most
``BLOCK`` rows, each block after the other, and every task returns its best rows
for each anchor. Nothing else is broadcast or collected.

Odd rows: those with a missing id, label or vector, or with a component that is null
or no finite number, take no part. Vectors are compared with those of the same
length only. An anchor is never paired with its own ``vec_id``; of anchors that
share one, the first by label and vector is taken, while other rows that share one
count each on its own. An empty table gives an empty result.
Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.store import stored

#: Anchors sent to the tasks at once, and in one tree. 50,000 of 64 components take 26 MB.
BLOCK, TREE = 50_000, 2_000
#: Scores held at once while a tree is walked, and rows per task if there are more tasks than cores.
WALKED, TASK_ROWS = 1 << 21, 100_000
SCALE = 256

TREE_ROWS = "tree long, place int, vec_id long, label long, vector array<double>, parent int, edge double"
FOUND = "anchor_id long, slot int, vec_id long, score long"


def spanning_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """Anchors of one tree in an order that has every parent before its children, with the length of the edge to it."""
    vectors = np.stack(rows["vector"].to_numpy()).astype(float)
    near, parent = np.full(len(vectors), np.inf), np.zeros(len(vectors), int)
    left, order, edges = np.ones(len(vectors), bool), [], []
    own = 0
    while True:
        left[own] = False
        order.append(own)
        edges.append(near[own])
        if not left.any():
            break
        far = np.sqrt(((vectors - vectors[own]) ** 2).sum(1))
        closer = left & (far < near)
        near[closer], parent[closer] = far[closer], own
        own = int(np.where(left, near, np.inf).argmin())
    place = np.argsort(order)
    return rows.iloc[order].assign(place=range(len(order)), parent=place[parent[order]], edge=edges)[
        ["tree", "place", "vec_id", "label", "vector", "parent", "edge"]
    ]


class Best:
    """The best rows seen so far for each anchor and each of its windows: highest score, then smallest id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores = np.full((*low.shape, keep), -np.inf)
        self.ids = np.zeros((*low.shape, keep), np.int64)

    def range(self, anchor: int) -> tuple[float, float]:
        """Scores outside of this range can't change anything for the anchor."""
        least = np.maximum(self.low[anchor], self.scores[anchor, :, -1]).min(initial=np.inf)
        return least, self.high[anchor].max(initial=-np.inf)

    def add(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for slot, (low, high) in enumerate(zip(self.low[anchor], self.high[anchor])):
            fits = (scores >= max(low, self.scores[anchor, slot, -1])) & (scores <= high)
            if fits.any():
                all_scores = np.concatenate([self.scores[anchor, slot], scores[fits]])
                all_ids = np.concatenate([self.ids[anchor, slot], ids[fits]])
                first = np.lexsort((all_ids, -all_scores))[: self.keep]
                self.scores[anchor, slot], self.ids[anchor, slot] = all_scores[first], all_ids[first]

    def rows(self, anchors: np.ndarray) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > -np.inf)
        scores = self.scores[anchor, slot, place].astype(np.int64)
        columns = [anchors[anchor], slot.astype(np.int32), self.ids[anchor, slot, place], scores]
        return pa.record_batch(columns, ["anchor_id", "slot", "vec_id", "score"])


def walk(tree: dict, best: Best, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
    """Score candidates at every anchor of a tree, as far as their bounds demand it."""
    norms = np.sqrt((vectors**2).sum(1))
    low, high = np.empty((2, len(tree["vec_id"]), len(ids)))
    for own, (anchor, label, parent, edge) in enumerate(zip(tree["vec_id"], tree["label"], tree["parent"], tree["edge"])):
        if own == 0:
            low[0] = high[0] = vectors @ tree["vector"][0]
        else:
            reach = edge * norms * (1 + 1e-9) + 1e-3
            np.subtract(low[parent], reach, out=low[own])
            np.add(high[parent], reach, out=high[own])
        least, most = best.range(own)
        fits = ((labels == label) == same_label) & (ids != anchor)
        open_ = np.flatnonzero(fits & (high[own] >= least) & (low[own] <= most))
        if own:
            low[own, open_] = high[own, open_] = vectors[open_] @ tree["vector"][own]
        best.add(own, ids[open_], low[own, open_])


def _scan(trees, keep: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best rows for the broadcast ``trees``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(t["low"], t["high"], keep) for t in trees.value]
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            starts, flat = np.cumsum(lengths) - lengths, column.flatten().to_numpy(zero_copy_only=False)
            for tree, own in zip(trees.value, best):
                size = tree["vector"].shape[1]
                alike = np.flatnonzero(lengths == size)
                step = max(1, WALKED // len(tree["vec_id"]))
                for part in np.split(alike, range(step, len(alike), step)):
                    walk(tree, own, ids[part], labels[part], flat[starts[part, None] + np.arange(size)], same_label)
        for tree, own in zip(trees.value, best):
            yield own.rows(tree["vec_id"])

    return found


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best ``keep`` of what all tasks found, numbered from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def comparable(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, components scaled and rounded down."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.where(known & F.coalesce(F.forall("embedding", sound), F.lit(False)))
    whole = lambda x: F.floor(x.cast("double") * scale).cast("double")
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), F.transform("embedding", whole).alias("vector"))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)
) -> DataFrame:
    """The best negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks
    the anchors. A negative's score is within ``window`` percent of the
    positive's. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    rows = comparable(vectors)
    one = F.min(F.struct("label", "vector")).alias("one")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(one).select("vec_id", "one.*")
    trees = max(1, -(-anchors.count() // TREE))
    tree = F.pmod(F.xxhash64("vec_id"), F.lit(trees)) + F.size("vector").cast("long") * trees
    joined = stored(anchors.withColumn("tree", tree).groupBy("tree").applyInPandas(spanning_tree, TREE_ROWS), "anchor-trees")
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    rows = rows.coalesce(tasks)
    parts, block, size = [], [], 0
    sizes = [tuple(r) for r in joined.groupBy("tree").count().orderBy("tree").toLocalIterator()]
    for number, (name, count) in enumerate(sizes, 1):
        block, size = [*block, name], size + count
        if size >= BLOCK or number == len(sizes):
            found = _block_negatives(rows, joined.where(F.col("tree").isin(block)), positives, negatives, window)
            parts.append(stored(found, "hard-negatives"))
            block, size = [], 0
    empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = parts[0] if parts else spark.createDataFrame([], empty)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _block_negatives(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """The negatives of one block of anchors."""
    context = rows.sparkSession.sparkContext
    trees = []
    for _, own in anchors.toPandas().sort_values("place").groupby("tree"):
        tree = {c: own[c].to_numpy() for c in ("vec_id", "label", "parent", "edge")}
        anywhere = np.full((len(own), 1), np.inf)
        trees.append(tree | {"vector": np.stack(own["vector"].to_numpy()), "low": -anywhere, "high": anywhere})
    near = _first(rows.mapInArrow(_scan(context.broadcast(trees), positives, True), FOUND), positives)
    near = stored(near.select("anchor_id", F.col("rank").alias("no"), "vec_id", "score"), "nearest-positives")

    known = near.toPandas()
    low, high = (known["score"] * window[0] + 99) // 100, known["score"] * window[1] // 100
    for tree in trees:
        place = pd.Series(range(len(tree["vec_id"])), tree["vec_id"]).reindex(known["anchor_id"])
        here = place.notna().to_numpy()
        at = place[here].to_numpy(int), known["no"][here].to_numpy() - 1
        shape = len(tree["vec_id"]), positives
        tree["low"], tree["high"] = np.full(shape, np.inf), np.full(shape, -np.inf)
        tree["low"][at], tree["high"][at] = low[here], high[here]
    far = _first(rows.mapInArrow(_scan(context.broadcast(trees), negatives, False), FOUND), negatives)
    far = far.select(
        "anchor_id", (F.col("slot") + 1).alias("no"), "rank",
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    )
    return far.join(near, ["anchor_id", "no"]).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), "rank", "negative_id",
        F.col("score").alias("positive_score"), "negative_score",
    )
