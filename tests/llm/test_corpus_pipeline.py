"""Each stage of the corpus pipeline on small made-up documents, and all stages in a row."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

import corpus_pipeline
from starlens.llm import queries
from starlens.llm.sampled_pieces import decoded_text

# ``target`` and ``_quality`` are names that stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, target string, _quality int"


def prose(chance, n):
    return " ".join("".join(chance.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    """Clean documents 0 to 29, a copy of one (40), a near copy of another (41), short ones, and a repeated row without an id."""
    chance = np.random.default_rng(11)
    clean = {i: prose(chance, 200) for i in range(30)}
    rows = [(i, text, "en", "ab"[i % 2], "mine", 7) for i, text in clean.items()]
    rows += [(40, clean[3].upper(), None, "a", None, None), (41, clean[4] + " more", None, None, None, None)]
    rows += [(50, None, "en", "a", "mine", 7), (51, "", "en", None, "mine", 7), (52, "too short", None, "b", "mine", 7)]
    return rows + [(None, prose(chance, 200), None, None, None, None)] * 2


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect() if r.doc_id is not None)


def test_filters_keep_clean_documents(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    expected = {"drop_poor_documents": {50, 51, 52}, "drop_exact_copies": {3, 50}, "drop_near_copies": {3, 4, 50}}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert set(ids(docs)) - set(ids(kept)) == expected[name], name


def test_weakly_linked_families_leave_one_document(spark):
    """Twelve made-up texts a family: all are similar, but each has five that are closer than those of the other half."""
    chance, rows = np.random.default_rng(12), []
    for _ in range(20):
        original = prose(chance, 300).split()
        for copy in range(12):
            words = list(original)
            for place in [10 + 20 * copy, *([255, 265, 275, 285] if copy >= 6 else [])]:
                words[place] = "half" if place > 250 else f"copy{copy}"
            rows.append((len(rows), " ".join(words), None, None, None, None))
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert ids(kept) == list(range(11, 240, 12))


def test_stages_bear_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0, name


def test_all_stages_in_a_row(spark, documents):
    folder = tempfile.mkdtemp(prefix="documents-")
    spark.createDataFrame(documents, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.columns == [*spark.createDataFrame([], SCHEMA).columns, "pieces"]
    rows = encoded.withColumn("back", decoded_text(spark, "pieces", queries.piece_model())).collect()
    assert all(r.back == r.text for r in rows)
    kept = {r.doc_id for r in rows}
    assert kept <= {*range(30), 40, 41, None} - {3, 4} and len(kept) > 25
