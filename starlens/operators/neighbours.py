"""The nearest neighbours of every row in a space of a few features, exact and without comparing all pairs.

1. Rows with equal features are one point, which keeps only as many ids as can be anybody's neighbours. A point shared by a
   third of all rows thus costs no more than another.
2. Median splits of a bounded sample cut the space into cells of about ``CELL_POINTS`` points.
3. Each point finds its nearest points in its own cell. The distance of the last of them is as far as it has to look.
4. It then visits only those other cells whose points come within that distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.session import pin

CELL_POINTS = 4096
#: Limits of what the driver and every task hold: points sampled for the splits, and cells.
SAMPLE, MAX_CELLS = 1 << 16, 1 << 16
#: Points compared with others at a time.
_TILE = 256

_PAIRS = "point bigint, other bigint, distance double"


def split_space(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature and value of each split, in heap order from 1: cell ``i`` is cut into ``2 * i`` and ``2 * i + 1``."""
    feature, value = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
    inside = {1: points}
    for cell in range(1, 1 << depth):
        own = inside.pop(cell)
        if len(own):
            feature[cell] = np.ptp(own, axis=0).argmax()
            value[cell] = np.median(own[:, feature[cell]])
        above = own[:, feature[cell]] > value[cell]
        inside[2 * cell], inside[2 * cell + 1] = own[~above], own[above]
    return feature, value


def cell_of(points: np.ndarray, feature: np.ndarray, value: np.ndarray) -> np.ndarray:
    at = np.ones(len(points), np.int64)
    for _ in range(len(feature).bit_length() - 1):
        at = 2 * at + (points[np.arange(len(points)), feature[at]] > value[at])
    return at - len(feature)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _nearest(asking: pa.Table, there: pa.Table, k: int, width: int) -> pa.Table:
    """The ``k`` nearest other points in a cell for each asking point, none farther than its ``reach``."""
    x, y = _matrix(asking.column("features"), width), _matrix(there.column("features"), width)
    own, other, reach = (np.asarray(c) for c in (asking.column("point"), there.column("point"), asking.column("reach")))
    found = [(own[:0], other[:0], reach[:0])]
    # One matrix product gives all squared distances up to rounding. Only those of the points chosen by it are worked out in full.
    middle = y.mean(axis=0) if len(y) else np.zeros(width)
    there_squares = ((y - middle)**2).sum(axis=1)
    right = np.vstack([-2 * (y - middle).T, np.ones(len(y)), there_squares])
    for i in range(0, len(x), _TILE):
        part = slice(i, i + _TILE)
        centred = x[part] - middle
        squares = (centred**2).sum(axis=1)
        square = np.column_stack([centred, squares, np.ones(len(centred))]) @ right
        if asking is there:
            square[np.arange(len(centred)), np.arange(i, i + len(centred))] = np.inf
        rounding = 1e-14 * (squares + there_squares.max(initial=0))
        chosen = (square <= (reach[part]**2 * (1 + 1e-12) + rounding)[:, None]) & (square < np.inf)
        many = np.flatnonzero(chosen.sum(axis=1) > k)
        if len(many):
            best = np.argpartition(square[many], k - 1, axis=1)[:, :k]
            chosen[many] = False
            chosen[many[:, None], best] = True
        row, column = np.nonzero(chosen)
        near = np.sqrt(sum((x[part][row, f] - y[column, f])**2 for f in range(width)))
        within = near <= reach[part][row]
        found.append((own[part][row[within]], other[column[within]], near[within]))
    return pa.table(dict(zip(("point", "other", "distance"), map(np.concatenate, zip(*found)))))


def _nearest_points(points: DataFrame, k: int, width: int) -> DataFrame:
    """(``point``, ``other``, ``distance``): the ``k`` nearest other points of each of ``points`` (``point``, ``features``)."""
    spark, n = points.sparkSession, points.count()
    depth = min(max(0, math.ceil(math.log2(max(n, 1) / CELL_POINTS))), MAX_CELLS.bit_length() - 1)
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < F.lit(min(1.0, SAMPLE / max(n, 1)) * (1 << 30)))
    splits = spark.sparkContext.broadcast(split_space(_matrix(sample.select("features").toArrow().column(0), width), depth))

    def locate(features: pa.Array) -> pa.Array:
        return pa.array(cell_of(features.flatten().to_numpy().reshape(-1, width), *splits.value))

    locate.__annotations__ = {"features": pa.Array, "return": pa.Array}
    placed = pin(points.select("point", "features", F.arrow_udf(locate, "bigint")("features").alias("cell"), F.lit(float("inf")).alias("reach")))
    home = pin(placed.groupBy("cell").applyInArrow(lambda rows: _nearest(rows, rows, k, width), _PAIRS))
    component = lambda i: F.element_at("features", i + 1)
    boxes = placed.groupBy("cell").agg(*[F.min(component(i)) for i in range(width)], *[F.max(component(i)) for i in range(width)]).collect()
    box = spark.sparkContext.broadcast(np.array(boxes, float).reshape(-1, 1 + 2 * width))

    def within(features: pa.Array, reach: pa.Array, cell: pa.Array) -> pa.Array:
        cells, low, high = box.value[:, 0].astype(np.int64), box.value[:, 1:1 + width], box.value[:, 1 + width:]
        x, reach, cell = features.flatten().to_numpy().reshape(-1, width), reach.to_numpy(), cell.to_numpy()
        found = []
        for i in range(0, len(x), _TILE):
            part = slice(i, i + _TILE)
            gap = sum(np.maximum(np.maximum(low[:, f] - x[part, f, None], x[part, f, None] - high[:, f]), 0)**2 for f in range(width))
            found += [cells[row] for row in (np.sqrt(gap) <= reach[part, None]) & (cells != cell[part, None])]
        return pa.array(found, pa.list_(pa.int64()))

    within.__annotations__ = {"features": pa.Array, "reach": pa.Array, "cell": pa.Array, "return": pa.Array}
    reach = home.groupBy("point").agg(F.when(F.count(F.lit(1)) == k, F.max("distance")).alias("_reach"))
    asking = placed.join(reach, "point", "left").select("point", "features", "cell", F.coalesce("_reach", "reach").alias("reach"))
    visits = pin(asking.withColumn("cell", F.explode(F.arrow_udf(within, "array<bigint>")("features", "reach", "cell"))))
    away = visits.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(lambda asking, there: _nearest(asking, there, k, width), _PAIRS)
    order = Window.partitionBy("point").orderBy("distance", "other")
    return home.unionByName(away).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k).drop("_n")


def nearest_neighbours(rows: DataFrame, key: str, features: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row: ``key``, ``neighbour_id``, ``position`` (from 1) and Euclidean ``distance``.

    ``key`` is unique and no feature is missing. Of rows equally far those with smaller ids come first; where more of them than
    fit are equally far, any of them may be returned.
    """
    spread = rows.select(F.col(key).alias("id"), F.array(*[F.col(f).cast("double") + 0.0 for f in features]).alias("features"))
    rank = F.row_number().over(Window.partitionBy("features").orderBy("id"))
    points = pin(spread.withColumn("_n", rank).where(F.col("_n") <= k + 1).groupBy("features").agg(F.sort_array(F.collect_list("id")).alias("ids"))
                 .withColumn("point", F.monotonically_increasing_id()))
    pairs = _nearest_points(points.select("point", "features"), k, len(features))
    near = pairs.join(points.select(F.col("point").alias("other"), "ids"), "other").select("point", "distance", F.explode("ids").alias("id"))
    own = points.select("point", F.lit(0.0).alias("distance"), F.explode("ids").alias("id"))
    # One more than asked for, as each row leaves itself out.
    first = F.row_number().over(Window.partitionBy("point").orderBy("distance", "id"))
    lists = near.unionByName(own).withColumn("_n", first).where(F.col("_n") <= k + 1).groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near"))
    found = spread.join(points.join(lists, "point").select("features", "near"), "features")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return found.select("id", F.posexplode(others).alias("_at", "_near")).select(
        F.col("id").alias(key), F.col("_near.id").alias("neighbour_id"), (F.col("_at") + 1).alias("position"), "_near.distance")
