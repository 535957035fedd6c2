"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive does.

The score of two rows is the inner product of their vectors. A search compares a set of anchors with all rows:

1. With each vector its segments' means and deviations are stored, for few long and for more short segments. The product of
   two segments' means, plus or minus the product of their deviations, bounds what the segment adds to the score.
2. A task goes through its rows in tiles. The bounds of the long segments rule out most pairs of a tile, those of the short
   ones more, and only the rest is scored. Bounds are held against the best scores found so far.
3. Each task returns its best rows for each question, and a window takes the best of all tasks.

Anchors are sent to the tasks in blocks of at most ``BLOCK``, so nothing that grows with the data is broadcast. Positives are
searched first; their scores are the limits of the search for negatives.

Defined cases: rows without an id, label or vector, or with a missing or infinite component, take no part. Rows that share
the anchor's id are neither positives nor negatives of it, and one of them is the anchor. Of rows with equal scores the smaller id comes first; if both are
equal, rows are alike and any may come first. Shorter vectors count as filled up with zeros. Scores are exact below 2**63.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.vector_algebra import as_matrix, finite
from starlens.session import pin

#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16)
#: Anchors sent to the tasks at a time.
BLOCK = 50_000
#: Anchors and rows compared at a time.
TILE_ANCHORS, TILE_ROWS = 1024, 4096

_FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def summaries(x: np.ndarray) -> np.ndarray:
    """Means and deviations of the segments of each row, level by level, scaled so that products need no further factor."""
    found = []
    for n in SEGMENTS:
        edges = np.unique(np.arange(n) * x.shape[1] // n)
        length = np.diff(np.r_[edges, x.shape[1]])
        mean = np.add.reduceat(x, edges, axis=1) / np.sqrt(length)
        square = np.add.reduceat(x * x, edges, axis=1)
        found += [mean, np.sqrt(np.maximum(square - mean * mean, 0))]
    return np.concatenate(found, axis=1)


def _levels(width: int) -> list[tuple[slice, slice]]:
    """Where the means and the deviations of each level stand in a summary of vectors of ``width`` components."""
    found, at = [], 0
    for n in SEGMENTS:
        n = min(n, width)
        found.append((slice(at, at + n), slice(at + n, at + 2 * n)))
        at += 2 * n
    return found


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where that is exact, as it is much faster."""
    if len(a) and len(b) and np.abs(a).max() * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


@dataclass
class Questions:
    """Anchors with one or more questions each: the best ``n_best`` rows whose score lies between ``low`` and ``high``."""

    anchor_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    summary: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    n_best: int

    def part(self, rows: slice) -> Questions:
        return replace(self, **{name: getattr(self, name)[rows] for name in ("anchor_id", "label", "vector", "summary", "low", "high")})


class Search:
    """The best rows seen so far for some questions."""

    def __init__(self, questions: Questions):
        self.q = questions
        self.low = questions.low.copy()
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def look(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray) -> None:
        """Take the rows of a tile into account."""
        q = self.q
        low, high = self.low.min(axis=1), q.high.max(axis=1)
        open_pairs = ((q.label[:, None] == labels) == q.same_label) & (q.anchor_id[:, None] != ids)
        anchors, rows = np.arange(len(low)), np.arange(len(ids))
        for mean, deviation in _levels(vectors.shape[1]):
            some_anchors, some_rows = open_pairs.any(axis=1), open_pairs.any(axis=0)
            anchors, rows, open_pairs = anchors[some_anchors], rows[some_rows], open_pairs[np.ix_(some_anchors, some_rows)]
            middle = q.summary[anchors, mean] @ summary[rows, mean].T
            spread = q.summary[anchors, deviation] @ summary[rows, deviation].T
            # Scores are whole numbers, so half a point covers the rounding of the bounds.
            slack = 0.5 + 1e-12 * (np.abs(middle) + spread)
            open_pairs &= (middle + spread + slack >= low[anchors, None]) & (middle - spread - slack <= high[anchors, None])
        a, r = np.nonzero(open_pairs)
        if not len(a):
            return
        score = _scores(q.vector[anchors], vectors[rows])[a, r]
        a, r = anchors[a], rows[r]
        n_slots = self.low.shape[1]
        for i in range(n_slots):
            fits = (score >= self.low[a, i]) & (score <= q.high[a, i])
            self.slot = np.r_[self.slot, a[fits] * n_slots + i]
            self.score, self.id = np.r_[self.score, score[fits]], np.r_[self.id, ids[r[fits]]]
        order = np.lexsort((self.id, -self.score, self.slot))
        slot = self.slot[order]
        first = np.searchsorted(slot, slot)
        place = np.arange(len(slot)) - first
        best = order[place < q.n_best]
        last = order[place == q.n_best - 1]
        self.low.reshape(-1)[self.slot[last]] = self.score[last]
        self.slot, self.score, self.id = self.slot[best], self.score[best], self.id[best]

    def found(self) -> pa.RecordBatch:
        n_slots = self.low.shape[1]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.q.anchor_id[self.slot // n_slots]), pa.array((self.slot % n_slots).astype(np.int32)), pa.array(self.id),
             pa.array(self.score)], names=["anchor_id", "slot", "id", "score"])


def best_rows(stored: DataFrame, questions: Questions) -> DataFrame:
    """The answers from all rows of ``stored``: ``anchor_id``, ``slot``, ``id``, ``score`` and ``rank`` (from 1)."""
    shared = stored.sparkSession.sparkContext.broadcast(questions)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        width = q.vector.shape[1]
        searches = [Search(q.part(slice(i, i + TILE_ANCHORS))) for i in range(0, len(q.label), TILE_ANCHORS)]
        for batch in batches:
            for i in range(0, len(batch), TILE_ROWS):
                ids, labels, vectors, summary = batch.slice(i, TILE_ROWS).columns
                tile = ids.to_numpy(), labels.to_numpy(), as_matrix(vectors, width), as_matrix(summary, q.summary.shape[1])
                for search in searches:
                    search.look(*tile)
        yield from (search.found() for search in searches)

    found = stored.select("id", "label", "vector", "summary").mapInArrow(work, _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= questions.n_best)


def stored_vectors(vectors: DataFrame, id_col: str, label_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """The usable rows as ``id``, ``label``, ``vector`` and ``summary``, written once, and the length of the longest vector."""
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), F.col(vector_col).alias("_vector"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("_vector"))
    usable = usable.select("id", "label", F.col("_vector").cast("array<bigint>").alias("vector"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 0

    def work(vectors: pa.Array) -> pa.Array:
        found = summaries(as_matrix(vectors, width).astype(float)) if width else np.zeros((len(vectors), 0))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.reshape(-1)))

    work.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return pin(usable.withColumn("summary", F.arrow_udf(work, "array<double>")("vector"))), width


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score next below the positive.

    ``vectors`` holds arrays of whole numbers; ``is_anchor`` is a condition on a column ``id``. Positives are the best rows
    of the anchor's label. Negatives score at least ``least_percent`` of the positive's score and at most as much as it.
    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    stored, width = stored_vectors(vectors, id_col, label_col, vector_col)
    anchors = stored.where(is_anchor)
    n_blocks = max(1, -(-anchors.count() // BLOCK))
    parts = []
    for block in range(n_blocks):
        mine = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).dropDuplicates(["id"]).orderBy("id").toArrow().combine_chunks()
        column = {name: mine.column(name).combine_chunks() for name in mine.column_names}
        ids = column["id"].to_numpy()
        questions = Questions(
            ids, column["label"].to_numpy(), as_matrix(column["vector"], width), as_matrix(column["summary"], 2 * sum(min(n, width) for n in SEGMENTS)),
            np.full((len(ids), 1), np.iinfo(np.int64).min), np.full((len(ids), 1), np.iinfo(np.int64).max), True, n_positives)
        positives = pin(best_rows(stored, questions))
        known = positives.select("anchor_id", "rank", "score").toPandas()
        # A slot without a positive gets limits that no score meets.
        low, high = np.full((len(ids), n_positives), np.iinfo(np.int64).max), np.full((len(ids), n_positives), np.iinfo(np.int64).min)
        at = np.searchsorted(ids, known["anchor_id"].to_numpy()), known["rank"].to_numpy() - 1
        high[at] = known["score"]
        low[at] = -(-known["score"].to_numpy() * least_percent // 100)
        negatives = best_rows(stored, replace(questions, low=low, high=high, same_label=False, n_best=n_negatives))
        parts.append(pin(negatives.join(
            positives.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
            ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                          F.col("score").alias("negative_score"))))
    return reduce(DataFrame.unionByName, parts)
