"""Hard negatives against a comparison of every anchor with every row, on vectors made up here."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from transitlake.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score long, rank int, vector string"


def made_up_vectors():
    random.seed(12)
    centres = [[random.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [round(x + random.gauss(0, 0.5), 1) for x in centres[i % 4]], (i + (i % 5 == 0)) % 4) for i in range(300)]
    rows += [(300 + i, rows[1][1], i % 3) for i in range(60)]
    rows += [(400, None, 1), (401, [1.0] * 6, None), (410, [math.nan] * 6, 1), (411, [None, 1.0] * 3, 1),
             (412, [math.inf] * 6, 1), (420, [1.0, 2.0], 1), (421, [1.0, 2.0], 1), (422, [0.5, 1.0], 2), (430, [], 1)]
    return rows


def by_comparing_all(rows) -> set:
    sound = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, own) for i, v, own in sound if len(v) == len(vector) and i != anchor)
        for positive, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * positive <= -100 * s[0] <= -90 * positive]
            out |= {(anchor, i, k, n, -positive, -s) for k, (s, n, _) in enumerate(fits[:10], 1)}
    return out


@pytest.mark.parametrize("block, tree, walked", [(50_000, 2_000, 1 << 21), (10, 4, 64)], ids=["one block", "many blocks"])
def test_equals_comparing_all(spark, monkeypatch, block, tree, walked):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "TREE", tree)
    monkeypatch.setattr(mining, "WALKED", walked)
    rows = made_up_vectors()
    vectors = spark.createDataFrame([(*row, -1, -1, "clash") for row in rows], SCHEMA)
    found = mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) > 100
    assert set(map(tuple, found)) == by_comparing_all(rows)


def test_empty_table_and_repeated_anchors(spark):
    vectors = spark.createDataFrame([(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)], "vec_id long, embedding array<float>, label int")
    assert not mining.hard_negatives(vectors.limit(0), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in mining.hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 32768)]
