"""The cleaning steps of a corpus on odd tables: missing and repeated doc_ids, clashing columns, no rows; texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from transitlake.llm import exact_dedup, language, mixing, similar

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, key int, row string, `a.b` int"
LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"thing{i}" for i in range(60))
ALONE = " ".join(f"item{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, LONG), (2, LONG + " end"), (2, OTHER), (3, ALONE), (None, ALONE + " more"), (None, "short one"),
            (None, None), (5, ""), (6, "short one"), (6, "short one")]
    return spark.createDataFrame([(i, text, "en", "web", None, "x", 1, "y", 2) for i, text in rows], SCHEMA)


def kept(df) -> list:
    return sorted((str(r["doc_id"]), r["text"] or "") for r in df.collect())


def test_exact_copies(docs):
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(text for _, text in kept(left)) == sorted({text for _, text in kept(docs)})


def test_near_copies_go_row_by_row(docs):
    left = similar.without_near_copies(docs)
    assert left.columns == docs.columns
    assert kept(left) == sorted([("1", LONG), ("2", OTHER), ("3", ALONE), ("None", ""), ("5", ""), ("6", "short one"), ("6", "short one")])


def test_links_of_repeated_rows(docs):
    found = similar.similar_groups(docs.unionByName(docs.where("doc_id = 1")))
    of = {(r["doc_id"], r["n_shingles"]): (r["component_id"], r["n_links"]) for r in found.collect()}
    assert of[1, 56] == (1, 2) and of[2, 57] == (1, 2) and of[2, 56] == (2, 0)
    assert of[None, 57] == (3, 1) and of[6, 1] == (6, 2) and of[None, 1] == (6, 2) and of[None, 0] == (None, 0)


def test_languages_are_learned_without_doc_id(docs):
    model = language.fit_languages(docs)
    assert model.languages == ("en",)
    assert docs.where("doc_id is null and text is not null").select(language.language_of("text", model)["lang_pred"]).distinct().count() == 1


@pytest.mark.parametrize("step", [exact_dedup.without_copies, similar.without_near_copies, mixing.mixed_documents])
def test_no_rows(docs, step):
    none = step(docs.limit(0))
    assert none.columns == docs.columns and none.count() == 0
