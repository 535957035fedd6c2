"""Join shapes of the dataflows: strict and redirecting lookups, NULL-safe merge joins
and positional pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import sequential_ids


def lookup_strict(rows: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of a key-unique ``dim``; a key with no dimension row fails the job.

    A left join plus a marker column: the check is an expression on every output
    row (``raise_error``), so column pruning cannot drop it and rows are never
    multiplied (the dimension is reduced to one row per key first).
    """
    d = dim.groupBy(key).agg(*[F.first(c).alias(c) for c in columns]).withColumn("_found", F.lit(True))
    j = rows.join(d, key, "left")
    checked = F.when(F.col("_found").isNull(),
                     F.raise_error(F.concat(F.lit(f"lookup failed: no dimension row for {key}="),
                                            F.col(key).cast("string"))))
    return j.withColumn("_found", F.coalesce(F.col("_found"), checked.cast("boolean"))).filter(
        F.col("_found")).select(*rows.columns, *columns)


def lookup_redirect(rows: DataFrame, dim: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a dimension row, rows without one) by an inner join and an anti join."""
    keys = dim.select(key).distinct()
    return rows.join(keys, key, "left_semi"), rows.join(keys, key, "left_anti")


def merge_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join where NULL equals NULL on every key."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def positional_join(left: DataFrame, left_order: Sequence[str], right: DataFrame, right_order: Sequence[str],
                    id_prefix: str = "TR") -> DataFrame:
    """Pair row i of ``left`` with row i of ``right`` (each in its own order), stopping at the
    shorter side.  Output ``track_id`` is ``<prefix>`` + 6-digit i; the left's old ``track_id`` is kept
    as ``original_id``.  Positions come from gap-free numbering, so pairing is one equi-join."""
    ln = sequential_ids(left, list(left_order), "_i")
    rn = sequential_ids(right, list(right_order), "_i", bucket_by=[F.floor(F.col(right_order[0]) / F.lit(1024))])
    j = ln.select("_i", F.col("track_id").alias("original_id")).join(
        rn.select("_i", *[c for c in right.columns if c not in right_order]), "_i")
    return j.select(F.format_string(f"{id_prefix}%06d", F.col("_i")).alias("track_id"), "original_id",
                    *[c for c in right.columns if c not in right_order])
