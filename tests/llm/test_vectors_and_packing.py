"""Hard negatives, packing and whitening against brute force, on small tables with odd rows among them."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.llm import hard_negatives, packing, queries, vector_algebra, whitening

VECTORS = "vec_id long, embedding array<float>, label int, id long, slot int, summary string"


def embeddings(spark, folder, vectors, labels):
    """A table of embeddings with extra columns whose names the operators use themselves."""
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label, 7, 7, "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows, VECTORS).repartition(3).write.parquet(os.path.join(folder, "embeddings.parquet"))


def odd_vectors(seed, n, width=12):
    chance = np.random.default_rng(seed)
    found = list(chance.normal(size=(n, width)) * np.linspace(0.1, 1, width) + 0.3)
    for i in range(0, n, 9):
        found[i] = found[3]
    found[5], found[6], found[7], found[8] = None, [None] * width, [float("nan")] + [0] * (width - 1), [float("inf")] * width
    return found


def usable(vectors):
    return {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors) if v is not None and None not in list(v) and np.isfinite(v).all()}


def brute_negatives(vectors, labels):
    x = {i: np.floor(256 * v).astype(int) for i, v in usable(vectors).items() if labels[i] is not None}
    label = {i: (labels[i] + 1) % 10 if i % 7 == 0 else labels[i] for i in x}
    found = []
    for a in (i for i in x if i % 100 == 0):
        order = sorted((-int(x[a] @ x[i]), i) for i in x if i != a)
        for p_score, p in [(-s, i) for s, i in order if label[i] == label[a]][:5]:
            fits = [(-s, i) for s, i in order if label[i] != label[a] and 80 * p_score <= -100 * s <= 100 * p_score]
            found += [(a, p, rank + 1, i, p_score, s) for rank, (s, i) in enumerate(fits[:5])]
    return sorted(found)


@pytest.mark.parametrize("kinds", [3, 1])
def test_hard_negatives_equal_brute_force(spark, tmp_path, monkeypatch, kinds):
    monkeypatch.setattr(hard_negatives, "BLOCK", 3)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 64)
    vectors = odd_vectors(kinds, 900)
    labels = [i % kinds if i % 50 != 4 else None for i in range(900)]
    embeddings(spark, str(tmp_path), vectors, labels)
    found = queries.mine_hard_negatives(spark, str(tmp_path))
    rows = sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))
    assert rows == brute_negatives(vectors, labels) and rows


def test_segments_bound_every_score():
    chance = np.random.default_rng(3)
    for width in (1, 3, 5, 64, 100):
        x = np.floor(256 * chance.normal(size=(60, width)))
        summary, exact = hard_negatives.summaries(x), x @ x.T
        last = np.inf
        for mean, deviation in hard_negatives._levels(width):
            middle, spread = summary[:, mean] @ summary[:, mean].T, summary[:, deviation] @ summary[:, deviation].T
            assert (np.abs(exact - middle) <= spread + 1e-6).all()
            assert spread.mean() <= last
            last = spread.mean()
        assert summary.shape[1] == 2 * sum(min(n, width) for n in hard_negatives.SEGMENTS)


def test_empty_tables(spark, tmp_path):
    embeddings(spark, str(tmp_path), [None], [1])
    assert queries.mine_hard_negatives(spark, str(tmp_path)).count() == 0
    assert queries.whiten_embeddings(spark, str(tmp_path)).count() == 0


def test_eigenvectors_of_close_and_equal_values():
    chance = np.random.default_rng(5)
    turn, _ = np.linalg.qr(chance.standard_normal((30, 30)))
    for values in ([9, 9, 9, 4, 4] + [1] * 25, [5, 5 - 1e-9, 5 - 1e-6, 4.99] + [1] * 26, [3] + [0] * 29, [1] * 30, range(30, 0, -1)):
        matrix = turn @ np.diag(np.array(values, float)) @ turn.T
        found, vectors = vector_algebra.leading_vectors(matrix, 8)
        assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitened_vectors_equal_a_dense_solution(spark, tmp_path):
    vectors = odd_vectors(11, 400)
    vectors[20] = [1.0, 2.0]  # a vector of another length than the others
    embeddings(spark, str(tmp_path), vectors, [1] * 400)
    kept = {i: v for i, v in usable(vectors).items() if len(v) == 12}
    x = np.floor(1024 * np.stack(list(kept.values()))).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    rows = queries.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()
    assert len(rows) == 8 * len(kept) and set(rows.vec_id) == set(kept) and set(rows.n) == {len(kept)}
    found = rows.whitened.to_numpy().reshape(-1, 8)
    found *= np.sign(found[0]) * np.sign(expected[0])
    assert np.allclose(found, expected, atol=1e-8)
    exact = [sum((len(kept) * int(a) - int(s))**2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert rows.deviation.tolist() == [d for d in exact for _ in range(8)]
    assert np.allclose(rows.explained[:8], values[::-1][:8] / values.sum()) and rows.identity_error.max() < 1e-9


def test_vectors_without_variance_have_no_component(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 5, "v array<double>")
    fitted = whitening.fit_whitening(same, "v", 8)
    assert fitted.n == 5 and len(fitted.values) == 0
    line = spark.createDataFrame([([float(i), 2.0 * i],) for i in range(5)], "v array<double>")
    assert len(whitening.fit_whitening(line, "v", 8).values) == 1


TEXTS = [None, "", " ", "\n\n  \n word", "don't 'tis we'll", "a  b   c\t\td", "日本語 text \U0001F600   x　 y", "perché no?  Sì!", "<|endoftext|> x",
         "word " * 3000, "x" * 9000, "\n" * 3000, "é" * 700 + " end", " lead", "trail ", "1234 5,6.7\r\nA_b\x1c c"]


def test_packed_pieces_hold_the_tokens_of_every_text(spark, tmp_path):
    from tokenizers import Tokenizer

    chance = np.random.default_rng(1)
    texts = TEXTS + [" ".join("".join(chance.choice(list("abcde"), 5)) for _ in range(n)) for n in chance.integers(1, 900, 300)] + ["same words here"] * 600
    rows = [(i if i % 40 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, length int")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    whole = packing.place_pieces(packing.tokenised_pieces(docs, file)).toPandas()
    for i, own in whole[whole.doc_id.notna()].groupby("doc_id"):
        own = own.sort_values("piece")
        assert np.concatenate(own.ids.tolist()).tolist() == ids[i]
        assert own.start.tolist() == np.r_[0, np.cumsum(own.length)[:-1]].tolist() and (own.length.iloc[1:] == 1024).all()
    digest = queries.pack_documents(spark, str(tmp_path)).toPandas()
    assert len(digest) == len(whole) == sum(-(-len(v) // 1024) for v in ids.values())
    for i, own in digest[digest["piece"].eq(0) & digest.doc_id.notna()].set_index("doc_id").iterrows():
        assert own.ids_crc32 == zlib.crc32(np.array(ids[i][:int(own.length)], "<u4").tobytes())
    for table in (whole, digest):
        for _, own in table.groupby("sequence_id"):
            own = own.sort_values("offset")
            assert own.offset.tolist() == np.r_[0, np.cumsum(own.length)[:-1]].tolist() and own.length.sum() <= 1024
    assert whole.sequence_id.nunique() <= 1.01 * sum(map(len, ids.values())) / 1024 + 1


def test_packing_of_histograms():
    chance = np.random.default_rng(2)
    for histogram in (np.zeros(65), np.eye(65)[64] * 9, np.eye(65)[40] * 7, np.eye(65)[1] * 1000, chance.integers(0, 40, 65), chance.integers(0, 2, 65)):
        histogram = histogram.astype(int)
        histogram[0] = 0
        rows = packing.plan(histogram)
        filled = {}
        for length in range(1, 65):
            own = rows[rows[:, 0] == length]
            for n in range(histogram[length]):
                row = own[np.searchsorted(own[:, 1], n, side="right") - 1]
                step, place = divmod(n - row[1], row[4])
                filled.setdefault(row[2] + step, []).append((row[3] + place * length, length))
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= 64
        tokens = int(histogram @ np.arange(65))
        least = max(-(-tokens // 64), int(histogram[33:].sum()))
        assert least <= len(filled) <= 1.05 * least + 1


def test_no_documents_need_no_sequence(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.tokenised_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.place_pieces(pieces).where(F.col("sequence_id").isNotNull()).count() == 0
