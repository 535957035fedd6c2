"""Conditional split of rows into branches, and comparison of whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_split(df: DataFrame, branches: Sequence[tuple[str, Column]], default: str = "default",
                      tag: str = "_branch") -> dict[str, DataFrame]:
    """Route each row to the first branch whose predicate holds, else to ``default``.

    The branch tag is computed once; each output is a filter on it, so the
    branches share one scan when the caller caches the tagged frame.
    """
    expr = None
    for name, pred in branches:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    tagged = df.withColumn(tag, expr.otherwise(F.lit(default)) if expr is not None else F.lit(default))
    names = [n for n, _ in branches] + [default]
    return {n: tagged.filter(F.col(tag) == n).drop(tag) for n in names}


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both tables hold the same rows equally often. Rows are compared by 128 bits of their hashes, so only these are shuffled."""
    def marked(df: DataFrame, sign: int) -> DataFrame:
        # Hashes pass over NULL and the bounds of lists, so places of NULL are hashed too, and lists as text.
        values = [F.to_json(c, {"ignoreNullFields": "false"}) if kind.startswith(("array", "struct")) else F.col(c) for c, kind in left.dtypes]
        values += [F.isnull(c) for c in left.columns]
        return df.select(*[F.xxhash64(F.lit(i), *values).alias(f"h{i}") for i in range(2)], F.lit(sign).alias("sign"))

    return marked(left, 1).unionByName(marked(right, -1)).groupBy("h0", "h1").agg(F.sum("sign").alias("n")).where("n != 0").isEmpty()
