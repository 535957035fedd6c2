"""Order-dependent operators: keep-first deduplication and gap-free ids in file order.

Spark rows have no order, so every operator here takes the order column(s)
explicitly (a file position such as ``rec_no``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` value per exact key (NULL equals NULL).

    One aggregation with ``min_by`` of the whole row: partial aggregation runs
    before the shuffle, so a key holding a large share of rows costs no more
    than any other.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(F.min_by(packed, F.col(order)).alias("_row"))
              .select("_row.*"))


def sequential_ids(df: DataFrame, order: Sequence[str] | str, id_col: str, start: int = 1,
                   bucket_by: Sequence[Column] | None = None, bucket_width: int = 1 << 16) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order`` (ascending, unique).

    Rows are grouped into buckets whose order agrees with ``order`` - by default the first order
    column divided by ``bucket_width`` (integral keys); other keys go through :func:`_range_numbered`.
    Bucket sizes (one small row per bucket) give each bucket its offset, and ``row_number`` runs
    inside each bucket only.  With unique integral keys a bucket holds at most ``bucket_width``
    rows, so no window ever spans the table, the plan is deterministic without materialising
    anything, and a single shuffle moves the rows.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    if bucket_by is None:
        first = df.schema[order_cols[0]].dataType
        if not isinstance(first, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return _range_numbered(df, order_cols, id_col, start)
        bucket_by = [F.floor(F.col(order_cols[0]) / F.lit(bucket_width))]
    names = [f"_b{i}" for i in range(len(bucket_by))]
    bucketed = df.select("*", *[b.alias(n) for b, n in zip(bucket_by, names)])
    sizes = bucketed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running sum runs over the bucket table, never over the rows.
    before = Window.orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*names).orderBy(*order_cols)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within)).join(offsets, names)
    return numbered.withColumn(id_col, (F.col("_off") + F.col("_rn") + F.lit(start - 1)).cast("bigint")).drop(
        *names, "_rn", "_off")


def _range_numbered(df: DataFrame, order_cols: Sequence[str], id_col: str, start: int,
                    slice_rows: int = 1 << 20) -> DataFrame:
    """Gap-free numbering for keys without a fixed-width bucket (text): range slices of the order.

    A range partitioning (bounds from a sample of the keys) cuts the rows into ordered slices of
    about ``slice_rows`` each, whatever the keys look like.  Each slice is sorted inside its task
    and its rows take their position there.  Slices and positions are written once, so the slice
    of a row cannot change between the count and the numbering; slice sizes then give offsets.
    """
    from starlens.session import pin

    slices = max(1, -(-df.count() // slice_rows))
    ranged = df.repartitionByRange(slices, *order_cols).sortWithinPartitions(*order_cols)
    placed = pin(ranged.select("*", F.spark_partition_id().alias("_s"),
                               (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("_pos")))
    sizes = placed.groupBy("_s").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: the running sum runs over the slice table, never over the rows.
    before = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_s", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return placed.join(offsets, "_s").withColumn(
        id_col, (F.col("_off") + F.col("_pos") + F.lit(start)).cast("bigint")).drop("_s", "_pos", "_off")


def first_seen_ids(df: DataFrame, key: str, order: str, id_col: str, start: int = 1) -> DataFrame:
    """Number each distinct ``key`` (NULL included) by its first appearance in ``order``.

    Returns ``df`` with ``id_col`` added.  The distinct keys are numbered on
    their own (one row per key) and joined back with a NULL-safe equality.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias("_first"))
    ids = sequential_ids(firsts, "_first", id_col, start=start).drop("_first")
    joined = df.join(ids.withColumnRenamed(key, "_k"), df[key].eqNullSafe(F.col("_k")), "left")
    return joined.drop("_k")
