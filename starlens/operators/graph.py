"""Graph operators on tables of links: connected groups and weighted influence.

Both move narrow rows only and never gather a group, so one node may hold a large share of all links. Each step is written
to the shared folder, which keeps plans short and lets a lost executor repeat one step instead of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import pin


def connected(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of ``links`` (``a``, ``b``): nodes joined by any path get one root, the smallest.

    Each pass gives all nodes new random ranks, points every node at the lowest of itself and its neighbours, and replaces
    nodes by what they point at. Random ranks shrink also a chain whose ids rise from one end to the other by about half.
    """
    edges = pin(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    roots, turn = pin(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))), 0
    while not edges.isEmpty():
        ranked = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))
        point = pin(edges.groupBy("a").agg(F.min(ranked("b")).alias("low")).select("a", F.least("low", ranked("a"))["node"].alias("to")))
        roots = pin(roots.join(point.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        left, right = point.toDF("a", "x"), point.toDF("b", "y")
        edges = pin(edges.join(left, "a").join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        turn += 1
    least = roots.groupBy("root").agg(F.min("node").alias("least"))
    return pin(roots.join(least, "root").select("node", F.col("least").alias("root")))


def influence(weights: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """(``node``, ``influence``) solving ``p(a) = (1 - damping) / n + damping * sum of p(b) * w(a, b) / W(b)``.

    ``weights`` (``a``, ``b``, ``w``) holds each link in both directions. Values are within ``tolerance`` of the exact solution,
    as a share of each value, and add up to 1.

    The steps work on influence per unit of weight, ``p(a) / W(a)``. There a step averages over neighbours, so the largest
    change of a step bounds the error that is left. Links count the same both ways, which allows Chebyshev's weights
    between the last two steps; they need about a quarter of the steps that plain repetition takes.
    """
    totals = pin(weights.groupBy("a").agg(F.sum("w").cast("double").alias("total")))
    n = totals.count()
    if not n:
        return totals.select(F.col("a").alias("node"), F.col("total").alias("influence"))
    shares = pin(weights.join(totals, "a").select("a", "b", (damping * F.col("w") / F.col("total")).alias("share")))
    base = (1 - damping) / n / F.col("total")
    state = totals.select("a", "total", (1 / F.lit(totals.agg(F.sum("total")).first()[0])).alias("now")).withColumn("before", F.col("now"))
    factor = 1.0
    while True:
        inflow = shares.join(state.select(F.col("a").alias("b"), "now"), "b").groupBy("a").agg(F.sum(F.col("share") * F.col("now")).alias("inflow"))
        following = F.col("inflow") + base
        state = pin(state.join(inflow, "a").select(
            "a", "total", (F.lit(factor) * (following - F.col("before")) + F.col("before")).alias("next"), "now",
            F.abs(following - F.col("now")).alias("change")))
        change, least, whole = state.agg(F.max("change"), F.min("now"), F.sum(F.col("now") * F.col("total"))).first()
        if change / (1 - damping) <= tolerance / 2 * least:
            return state.select(F.col("a").alias("node"), (F.col("now") * F.col("total") / whole).alias("influence"))
        factor = 1 / (1 - damping**2 * factor / (2 if factor == 1 else 4))
        state = state.select("a", "total", F.col("next").alias("now"), F.col("now").alias("before"))
