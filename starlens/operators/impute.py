"""Group-mean imputation of missing audio features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.tables import AUDIO_FEATURES

log = logging.getLogger(__name__)


def impute_group_mean(df: DataFrame, key: str, features: Sequence[str] = AUDIO_FEATURES) -> DataFrame:
    """Fill each NULL feature with the mean of that feature over the rows of the same ``key``.

    Rows whose key is NULL or empty, and groups with no value for a feature, keep NULL.
    ``filled`` counts the cells filled in the row.  Means come from a ``groupBy`` (partial
    aggregation absorbs a key holding a large share of rows) joined back on the key.
    """
    means = (df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
             .groupBy(key).agg(*[F.avg(f).alias(f"_mean_{i}") for i, f in enumerate(features)]))
    j = df.join(means.withColumnRenamed(key, "_k"), df[key] == F.col("_k"), "left")
    filled = sum((F.col(f).isNull() & F.col(f"_mean_{i}").isNotNull()).cast("int") for i, f in enumerate(features))
    out = j.withColumn("filled", filled.cast("int"))
    for i, f in enumerate(features):
        out = out.withColumn(f, F.coalesce(F.col(f), F.col(f"_mean_{i}")))
    return out.drop("_k", *[f"_mean_{i}" for i in range(len(features))])


def filled_per_feature(df: DataFrame, key: str, features: Sequence[str] = AUDIO_FEATURES) -> dict:
    """Total cells that :func:`impute_group_mean` fills, per feature (one aggregate row)."""
    means = (df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
             .groupBy(key).agg(*[F.count(f).alias(f"_c_{i}") for i, f in enumerate(features)]))
    j = df.join(means.withColumnRenamed(key, "_k"), df[key] == F.col("_k"))
    row = j.agg(*[F.count_if(F.col(f).isNull() & (F.col(f"_c_{i}") > 0)).alias(f) for i, f in enumerate(features)])
    counts = row.first().asDict()
    log.info("imputed cells per feature: %s", counts)
    return counts
