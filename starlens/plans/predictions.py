"""Models that learn from tracks already known: the mood of a track from its sound, and its first-month streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.session import pin


def classify(rows: DataFrame, features: Sequence[str], tag: str, learn: Column) -> DataFrame:
    """Add ``predicted``: the tag that a row's features speak for, learned from the rows where ``learn`` holds.

    Features must be present and on one scale. Tags are a small vocabulary. Without a row to learn from ``predicted`` is
    NULL; with a single tag every row gets it.
    """
    vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    known = vectors.where(learn & F.col(tag).isNotNull()).select("_features", tag)
    if known.isEmpty():
        return rows.withColumn("predicted", F.lit(None).cast("string"))
    index = StringIndexer(inputCol=tag, outputCol="_label", stringOrderType="alphabetAsc").fit(known)
    model = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_best", family="multinomial", regParam=1e-4)
    found = model.fit(index.transform(known)).transform(vectors)
    named = IndexToString(inputCol="_best", outputCol="predicted", labels=index.labels).transform(found)
    return named.select(*rows.columns, "predicted")


def forecast(rows: DataFrame, group: str, attributes: Sequence[str], amount: str, earlier: Column) -> DataFrame:
    """Add ``forecast``: the ``amount`` to expect of each row that isn't ``earlier``, learned from those that are.

    Amounts spread over orders of magnitude, so the model works on ln(1 + amount). It knows the numeric ``attributes`` and the
    usual level of the row's ``group``, drawn towards the level of all rows where the group has few rows or where groups
    hardly differ. A row never counts towards the level it learns from. The fit resists outliers, and its errors on the
    earlier rows have median zero.

    A missing attribute counts as average; one beyond the values learned from counts as the nearest of them. Forecasts
    stay between zero and the largest amount learned from, and are 0 where there is nothing to learn from.
    """
    number = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    inputs = [f"_x{i}" for i in range(len(attributes))]
    table = pin(rows.withColumns({x: number(c) for x, c in zip(inputs, attributes)} | {
        "_earlier": F.coalesce(earlier, F.lit(False)), "_y": F.log1p(F.col(amount).cast("double"))}))
    known = table.where("_earlier AND _y IS NOT NULL")
    seen = known.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"), F.min("_y").alias("low"), F.max("_y").alias("high"),
                     *[f(x).alias(f"{name}{x}") for x in inputs for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]).first()
    new = table.where("NOT _earlier").select(*rows.columns, *inputs)
    if not seen["n"] or seen["low"] == seen["high"]:
        return new.select(*rows.columns, F.expm1(F.lit(seen["low"] or 0.0)).alias("forecast"))

    from_mean = F.col("_y") - seen["mean"]
    levels = known.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(from_mean).alias("_sum"), F.sum(from_mean * from_mean).alias("_squares"))
    levels = pin(levels)
    weight = _prior_rows(levels)

    def prepared(part: DataFrame, own: Column) -> DataFrame:
        """The model's inputs; ``own`` is what the row itself added to its group's level, NULL if nothing."""
        n, total = F.coalesce("_n", F.lit(0)), F.coalesce("_sum", F.lit(0.0))
        level = (total - F.coalesce(own, F.lit(0.0))) / (n - own.isNotNull().cast("int") + weight)
        joined = part.join(levels, F.col(group) == F.col("_group"), "left").withColumn("_level", F.when(n > 0, level).otherwise(0.0))
        near = {x: F.greatest(F.lit(seen[f"low{x}"]), F.least(F.lit(seen[f"high{x}"]), F.coalesce(x, F.lit(seen[f"mean{x}"]))))
                if seen[f"mean{x}"] is not None else F.lit(0.0) for x in inputs}
        return VectorAssembler(inputCols=["_level", *inputs], outputCol="_features").transform(joined.withColumns(near))

    learned = pin(prepared(known, from_mean).select("_features", "_y"))
    model = LinearRegression(featuresCol="_features", labelCol="_y", predictionCol="_fit", loss="huber", regParam=0.01).fit(learned)
    shift = model.transform(learned).agg(F.percentile_approx(F.col("_y") - F.col("_fit"), 0.5, 10_000)).first()[0]
    expected = F.least(F.lit(seen["high"]), F.greatest(F.lit(0.0), F.col("_fit") + shift))
    return model.transform(prepared(new, F.lit(None).cast("double"))).select(*rows.columns, F.expm1(expected).alias("forecast"))


def _prior_rows(levels: DataFrame) -> float:
    """How many rows the level of all rows counts for in a group: the variance inside groups over that between them."""
    within = F.sum(F.col("_squares") - F.col("_sum") * F.col("_sum") / F.col("_n")) / F.sum(F.col("_n") - 1)
    s = levels.where("_n > 1").agg(within.alias("within"), F.sum("_n").alias("n"), F.count(F.lit(1)).alias("groups"),
                                   F.sum(F.col("_sum") * F.col("_sum") / F.col("_n")).alias("between")).first()
    if not s["groups"]:
        return 1e6
    # The squares between groups hold one share of the variance inside them for each group.
    between = (s["between"] - s["groups"] * s["within"]) / s["n"]
    return min(1e6, max(1e-3, s["within"] / between)) if between > 0 else 1e6
