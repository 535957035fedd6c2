"""Select documents that look like a target set, by importance resampling.

Two generative models are estimated, one from target texts and one from all texts. Both take a text as a bag of single
words and word pairs, hashed to ``BUCKETS`` buckets. A document's importance is the ratio of its probabilities under the
two models. Adding Gumbel noise to the logarithm of the importance and taking the ``k`` largest draws ``k`` documents without
replacement with chances in proportion to their importance.

The noise comes from a hash of the document id, so reruns draw the same documents.

Defined cases: texts without a word have importance 1. Documents with a NULL id draw the same noise. Without any target text
both models are equal and the draw is uniform.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.text_arrays import SLICE_BYTES, by_slices, mix, slices, string_hashes, words
from starlens.operators.ordering import sequential_ids
from starlens.session import pin

BUCKETS = 10_000
#: Target documents that the target model is fitted on at most.
MAX_TARGETS = 20_000


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of neighbouring words."""
    found = words(texts)
    word = string_hashes(found.distinct)[found.code]
    pair = mix(word[:-1] * np.uint64(3) + word[1:])
    near = found.text[:-1] == found.text[1:]
    value = np.concatenate([word, pair[near]]) % np.uint64(BUCKETS)
    return np.concatenate([found.text, found.text[:-1][near]]), value.astype(np.int64)


def bucket_counts(docs: DataFrame, text_col: str, target_col: str) -> np.ndarray:
    """Occurrences of each bucket in all texts and in target texts, as an array of shape (2, ``BUCKETS``).

    Each task sums its own texts, so a task sends at most ``BUCKETS`` rows whatever it reads.
    """

    def count(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, target, at = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False), 0
            for part in slices(texts, SLICE_BYTES):
                text, bucket = _buckets(part)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[target[at:at + len(part)][text]], minlength=BUCKETS)
                at += len(part)
        there = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[0][there]), pa.array(total[1][there])],
                                         names=["bucket", "n_all", "n_target"])

    counted = docs.select(text_col, F.coalesce(target_col, F.lit(False))).mapInArrow(count, "bucket long, n_all long, n_target long")
    result = np.zeros((2, BUCKETS))
    for row in counted.groupBy("bucket").agg(F.sum("n_all"), F.sum("n_target")).collect():  # at most BUCKETS rows
        result[:, row[0]] = row[1:]
    return result


def log_importance(text: Column | str, counts: np.ndarray) -> Column:
    """Logarithm of target probability over raw probability, with one added to all counts."""
    smoothed = counts + 1
    ratio = np.diff(np.log(smoothed / smoothed.sum(axis=1, keepdims=True)), axis=0)[0] if counts[1].any() else np.zeros(BUCKETS)

    def score(part: pa.Array) -> pa.Array:
        owner, bucket = _buckets(part)
        return pa.array(np.bincount(owner, weights=ratio[bucket], minlength=len(part)))

    def work(texts: pa.Array) -> pa.Array:
        return by_slices(texts, pa.float64(), score)

    work.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(work, T.DoubleType())(text)


def resample(docs: DataFrame, targets: DataFrame, share: float, id_col: str = "doc_id", text_col: str = "text",
             max_targets: int = MAX_TARGETS) -> DataFrame:
    """Draw ``share`` of the documents: ``doc_id``, ``log_importance``, ``draw_key`` and ``kept`` for each.

    ``targets`` has the ids (``doc_id``) of target documents. Up to ``max_targets`` of them, chosen by hash, are marked in the
    corpus through a broadcast of that bounded size, so texts are never shuffled.
    """
    chosen = targets.select(F.col("doc_id").alias("_target")).distinct().orderBy(F.xxhash64("_target"), "_target").limit(max_targets)
    marked = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_target"), "left")
    counts = bucket_counts(marked.withColumn("_is_target", F.col("_target").isNotNull()), text_col, "_is_target")
    chance = (F.pmod(F.xxhash64(F.lit("draw"), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = docs.select(F.col(id_col).alias("doc_id"), log_importance(text_col, counts).alias("log_importance"),
                         (-F.log(-F.log(chance))).alias("noise"))
    keyed = pin(scored.select("doc_id", "log_importance", (-(F.col("log_importance") + F.col("noise"))).alias("_order"),
                              F.monotonically_increasing_id().alias("_row")))
    wanted = round(share * keyed.count())
    # Ranks come from sorted slices of the whole table, so the cut is exact and no task sees all rows.
    ranked = sequential_ids(keyed, ["_order", "_row"], "_rank")
    return ranked.select("doc_id", "log_importance", (-F.col("_order")).alias("draw_key"), (F.col("_rank") <= wanted).alias("kept"))
