"""Quality rules judged per document and per host.

A document fails on its own when it is very short or mostly repeats itself. Failures are then counted by
host. A host with few documents says little by its raw failure rate, so rates are shrunk towards the rate of
all hosts with a beta prior fitted to the hosts themselves. Documents of a host whose shrunk rate is above
``max_host_rate`` go too, even where the single document passes.

Defined cases: NULL and empty texts have no words and fail. Documents without a host are judged alone, as
nothing ties them together. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.llm.text_arrays import by_slices, words
from starlens.session import pin

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_RATE = 0.5

FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FEATURE_TYPE = pa.struct([(name, pa.int64()) for name in FEATURES])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines holding a word that equal an earlier line of their text, counted per text."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    coded = split.flatten().dictionary_encode()
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    if len(code):
        text, code = text[filled[code]], code[filled[code]]
    again = pd.Series(text * (len(filled) + 1) + code).duplicated().to_numpy()
    return np.bincount(text[again], minlength=len(texts))


def _repeated_words(text: np.ndarray, code: np.ndarray, n_texts: int, n_codes: int) -> np.ndarray:
    """Words covered by a window of three words that its text holds twice or more, counted per text."""
    if len(code) < 3:
        return np.zeros(n_texts, np.int64)
    whole = text[:-2] == text[2:]
    pair = pd.factorize(code[:-1] * n_codes + code[1:])[0].astype(np.int64)
    window = pd.factorize(pair[:-1] * n_codes + code[2:])[0].astype(np.int64)
    window = pd.factorize(window * n_texts + text[:-2])[0]
    found = np.bincount(window[whole], minlength=len(window))[window] > 1
    found &= whole
    covered = np.zeros(len(code), bool)
    for shift in range(3):
        covered[shift:len(code) - 2 + shift] |= found
    return np.bincount(text[covered], minlength=n_texts)


def measure_texts(texts: pa.Array) -> pa.Array:
    """The counts named in ``FEATURES`` for each text."""
    found = words(texts)
    chars = pc.utf8_length(found.distinct).to_numpy(zero_copy_only=False)
    symbols = pc.count_substring_regex(found.distinct, "[#*$%&|<>]").to_numpy(zero_copy_only=False)
    columns = [
        np.bincount(found.text, minlength=found.n_texts),
        found.per_text(chars[found.code]),
        found.per_text(symbols[found.code]),
        _repeated_lines(texts),
        _repeated_words(found.text, found.code, found.n_texts, len(found.distinct)),
    ]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(_FEATURE_TYPE))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in FEATURES]))
def text_features(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _FEATURE_TYPE, measure_texts)


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """Failures per host and their rate shrunk by an empirical beta prior: (host, n, failed, rate, common_rate).

    The prior takes the mean failure rate of all documents and the spread of the rates between hosts, less the
    spread that chance alone gives hosts of their sizes. Hosts that differ no more than by chance get the
    common rate.
    """
    hosts = pin(judged.where(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host"))
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(failed_col).alias("failed")))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("n") * F.col("n")).alias("n2"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("between")).first()
    if not total["n"]:
        return hosts.withColumns({"rate": F.lit(0.0), "common_rate": F.lit(0.0)})
    n, mean = total["n"], total["failed"] / total["n"]
    hosts = hosts.withColumn("common_rate", F.lit(float(mean)))
    chance = mean * (1 - mean)
    # Weighted variance of the rates, and the part of it that does not come from drawing n documents each.
    excess = (total["between"] - n * mean * mean) - chance * (total["hosts"] - 1)
    spread = excess / (n - total["n2"] / n) if n > total["n2"] / n else 0.0
    strength = chance / spread - 1 if spread > 0 else float("inf")
    if strength == float("inf"):
        return hosts.withColumn("rate", F.lit(float(mean)))
    strength = max(strength, 0.0)
    return hosts.withColumn("rate", (F.col("failed") + F.lit(mean * strength)) / (F.col("n") + F.lit(strength)))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` with one struct column ``_quality``: the text counts, ``base_failed``, ``host_rate`` and ``kept``.

    Texts are measured twice, for the host totals and for the verdicts; that costs less than writing a second copy of all
    texts in between. Only the bad hosts are joined back, so a large host is never gathered anywhere.
    """
    # Spark would measure once for a filter on the verdict and again for the columns; it repeats no non-deterministic function.
    measured = docs.withColumn("_quality", text_features.asNondeterministic()(text_col))
    q = F.col("_quality")
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    measured = measured.withColumn("_quality", q.withField("base_failed", failed))
    judged = measured.select(F.col(host_col).alias("host"), F.col("_quality.base_failed").alias("failed"))
    # Where most documents of all hosts fail, only a host that is worse than that says anything against its documents.
    bad = host_rates(judged, "host", "failed").where(F.col("rate") > F.greatest(F.lit(max_host_rate), "common_rate"))
    bad = bad.select(F.col("host").alias("_bad_host"), F.col("rate").alias("_bad_rate"))
    joined = measured.join(bad, measured[host_col] == bad["_bad_host"], "left")
    kept = ~F.col("_quality.base_failed") & F.col("_bad_host").isNull()
    return joined.withColumn("_quality", q.withField("bad_host_rate", F.col("_bad_rate")).withField("kept", kept)).drop(
        "_bad_host", "_bad_rate")
