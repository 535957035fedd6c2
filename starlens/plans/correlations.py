"""Rank correlations between columns of large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import pin

#: Distinct values numbered in one task.
SLICE_VALUES = 1 << 20


def mean_ranks(counts: DataFrame, group: Sequence[str], value: str, n: str = "n") -> DataFrame:
    """Add ``rank`` to a table of distinct values with their counts: equal values share the mean of their ranks in the group.

    The table is cut into ordered slices. Each value counts the smaller ones of its slice, and the slices before add their
    totals, so no task ever sorts a whole column.
    """
    slices = max(1, -(-counts.count() // SLICE_VALUES))
    placed = pin(counts.repartitionByRange(slices, *group, value).withColumn("_slice", F.spark_partition_id()))
    totals = placed.groupBy(*group, "_slice").agg(F.sum(n).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy(*group, "_slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.withColumn("_smaller", F.coalesce(F.sum(n).over(smaller), F.lit(0))).join(offsets, [*group, "_slice"])
    return ranked.withColumn("rank", F.col("_offset") + F.col("_smaller") + (F.col(n) + 1) / 2).drop("_slice", "_smaller", "_offset")


def rank_correlations(rows: DataFrame, left: Sequence[str], right: Sequence[str]) -> DataFrame:
    """(``left``, ``right``, ``rows``, ``correlation``) for each pair of numeric columns, over the rows that have both.

    NULL and NaN are missing. The correlation is NULL with fewer than two rows or where a side has one value only.
    """
    names = rows.sparkSession.createDataFrame([(a, b) for a in left for b in right], "left string, right string")
    present = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"), present(a).alias("x"), present(b).alias("y")) for a in left for b in right])).alias("p"))
    pairs = pin(pairs.select("p.*").where("x IS NOT NULL AND y IS NOT NULL").groupBy("left", "right", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    ranked = pairs
    for side in ("x", "y"):
        counts = pairs.groupBy("left", "right", side).agg(F.sum("n").alias("n"))
        ranked = ranked.join(mean_ranks(counts, ["left", "right"], side).drop("n").withColumnRenamed("rank", f"{side}_rank"), ["left", "right", side])
    sizes = pairs.groupBy("left", "right").agg(F.sum("n").alias("rows"))
    # The mean of all ranks is known, so ranks are centred before they are multiplied.
    from_mean = lambda side: F.col(f"{side}_rank") - (F.col("rows") + 1) / 2
    sums = ranked.join(F.broadcast(sizes), ["left", "right"]).groupBy("left", "right").agg(
        F.first("rows").alias("rows"), F.sum(F.col("n") * from_mean("x") * from_mean("y")).alias("xy"),
        F.sum(F.col("n") * from_mean("x") * from_mean("x")).alias("xx"), F.sum(F.col("n") * from_mean("y") * from_mean("y")).alias("yy"))
    correlation = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy"))))
    return names.join(sums, ["left", "right"], "left").select("left", "right", F.coalesce("rows", F.lit(0)).alias("rows"), correlation.alias("correlation"))

