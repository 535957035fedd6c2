"""Exact quantiles with linear interpolation, computed without gathering a column in one task.

Per group, approximate quantiles (bounded sketch) cut the values into buckets;
bucket sizes give each bucket's first rank; only the buckets holding a wanted
rank are looked at again.  A bucket of one repeated value answers at once.  A
bucket small enough for one task is ranked exactly with a window over that
bucket alone; a larger one is cut again by its own sketch, so no task ever
sorts more than ``max_rank_rows`` rows, however large the column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import pin

# Deepest refinement: each level divides a bucket by about ``buckets``, so four levels
# separate 256**4 (4e9) times the task bound.  Beyond it the buckets are ranked as they are.
MAX_DEPTH = 4


def _bucket_of(value: Column, splits: Column, steps: int) -> Column:
    """Number of split points strictly below ``value`` by binary search over a sorted array."""
    init = F.struct(F.lit(0).alias("lo"), F.size(splits).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        below = F.element_at(splits, mid + 1) < value
        go = acc["lo"] < acc["hi"]
        lo = F.when(go & below, mid + 1).otherwise(acc["lo"])
        hi = F.when(go & ~below, mid).otherwise(acc["hi"])
        return F.struct(lo.alias("lo"), hi.alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])


def values_at_ranks(v: DataFrame, keys: Sequence[str], ranks: DataFrame, buckets: int = 256,
                    max_rank_rows: int = 1 << 22, depth: int = 0) -> DataFrame:
    """The ``_rank``-th smallest ``_v`` (0-based) of each group, for every wanted rank.

    ``v`` has ``keys`` and a non-NULL double ``_v``; ``ranks`` has ``keys`` and ``_rank``, each rank
    below its group's size.  Returns ``keys``, ``_rank``, ``_v``.

    Bucket ``b`` of a group holds the values between split ``b-1`` (excluded) and split ``b``, so
    its rows are exactly the group's values within the bucket's own min and max; a later level
    reaches them by that range, without the splits.  One scalar per level (the largest bucket left
    to rank) reaches the driver.
    """
    keys = list(keys)
    ranks = ranks.select(*keys, "_rank").distinct()
    qs = [i / buckets for i in range(1, buckets)]
    sketch = v.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.percentile_approx("_v", qs, 4 * buckets)))
                                  .alias("_splits"))
    steps = max(1, buckets.bit_length() + 1)
    b = v.join(sketch, keys).withColumn("_b", _bucket_of(F.col("_v"), F.col("_splits"), steps))
    sizes = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"),
                                       F.max("_v").alias("_hi"))
    # One row per (group, bucket): bounded by groups x buckets.
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # One row per wanted rank, written once: the driver's check and the later steps read it
    # instead of sketching and bucketing the input again.
    needed = pin(ranks.join(sizes, keys).filter((F.col("_rank") >= F.col("_start"))
                                                & (F.col("_rank") < F.col("_start") + F.col("_c"))))
    constant = needed.filter(F.col("_lo") == F.col("_hi")).select(*keys, "_rank", F.col("_lo").alias("_v"))
    open_ranks = needed.filter(F.col("_lo") < F.col("_hi"))
    want = open_ranks.select(*keys, "_b", "_start", "_c", "_lo", "_hi").distinct()
    largest = want.agg(F.max("_c")).first()[0]
    if largest is None:
        return constant
    rows = (v.join(want, keys).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
            .select(*keys, "_b", "_start", "_v"))
    if largest <= max_rank_rows or depth >= MAX_DEPTH:
        within = Window.partitionBy(*keys, "_b").orderBy("_v")
        ranked = rows.withColumn("_rank", F.col("_start") + F.row_number().over(within) - 1)
        found = ranked.join(open_ranks.select(*keys, "_rank"), keys + ["_rank"]).select(*keys, "_rank", "_v")
    else:
        sub = f"_b{depth}"
        # Only the wanted buckets go on (a few per group); writing them once keeps the next
        # level from re-reading the whole input.
        inner = values_at_ranks(
            pin(rows.select(*keys, F.col("_b").alias(sub), "_v")), keys + [sub],
            open_ranks.select(*keys, F.col("_b").alias(sub), (F.col("_rank") - F.col("_start")).alias("_rank")),
            buckets, max_rank_rows, depth + 1)
        found = inner.join(want.select(*keys, F.col("_b").alias(sub), "_start"), keys + [sub]).select(
            *keys, (F.col("_rank") + F.col("_start")).alias("_rank"), "_v")
    return constant.unionByName(found)


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    buckets: int = 256, max_rank_rows: int = 1 << 22) -> DataFrame:
    """Per ``keys`` group: ``n`` and ``q<i>`` for each probability, with the interpolation
    ``v[floor(h)] + (h - floor(h)) * (v[floor(h)+1] - v[floor(h)])``, ``h = (n - 1) p``.

    NULL values are ignored.  No task ranks more than ``max_rank_rows`` values (see
    :func:`values_at_ranks`).
    """
    keys = list(keys)
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    # Wanted 0-based ranks per group and probability.
    targets = counts.select(*keys, "_n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "_p"))
    targets = targets.withColumn("_h", (F.col("_n") - 1) * F.col("_p")).withColumn(
        "_lo", F.floor("_h").cast("bigint")).withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n") - 1))
    ranks = targets.select(*keys, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))
    values = values_at_ranks(v, keys, ranks, buckets, max_rank_rows)
    lo = values.select(*keys, F.col("_rank").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = values.select(*keys, F.col("_rank").alias("_hi"), F.col("_v").alias("_vhi"))
    t = targets.join(lo, keys + ["_lo"]).join(hi, keys + ["_hi"])
    t = t.withColumn("_q", F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
    pivot = t.groupBy(*keys, "_n").agg(*[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}")
                                         for i in range(len(probs))])
    return pivot.withColumnRenamed("_n", "n")
