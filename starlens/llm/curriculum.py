"""Mix sources to target weights along a training run, with weights that change over time.

Each source has a weight schedule: a weight at the start of training and one at the end, linear in between. Its
share of the mix is the integral of that schedule. Targets stop at ``max_repeats`` times what a source holds, and
the excess goes to the other sources by weight. The documents of a source, in a fixed random order and repeated
where the target asks for it, form a queue of words. Inverting the source's cumulative demand gives the moment of
training at which each document is due, its position between 0 and 1. Sorting by position yields the training order.

No source is ever gathered in one task: running totals are taken inside blocks of about ``BLOCK_ROWS`` documents and
joined with the totals of the blocks before. All steps are DataFrame functions, and reruns agree.

Defined cases: NULL text has size 0 and takes no words. NULL sources form one source, ordered last. Rows repeated
with the same id are separate documents. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.llm.text_arrays import word_count
from starlens.session import pin

BLOCK_ROWS = 20_000

#: Weight at the start and the end of training, dealt to the sources in order. The integrals are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
SHARE = 1.5
MAX_REPEATS = 2


def _targets(sources: DataFrame, schedules: Sequence[tuple[float, float]], share: float, max_repeats: int) -> DataFrame:
    """Add ``weight_start``, ``weight_end`` and ``target`` to a table of (source, source_size).

    The common price of a unit of weight rises until capped sources no longer change. Each step is one aggregation.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    # One row per source: the numbering runs over the source table, never over the documents.
    turn = (F.row_number().over(order) - 1) % len(schedules)
    pick = lambda i: F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), (turn + 1).cast("int"))
    weighed = pin(sources.withColumns({"weight_start": pick(0), "weight_end": pick(1)}))
    weight, cap = (F.col("weight_start") + F.col("weight_end")) / 2, F.col("source_size") * max_repeats
    demand = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    price, capped = 0.0, -1
    while True:
        full = cap <= weight * price
        now = weighed.agg(F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, weight))).first()
        if now[0] == capped or not now[2]:
            break
        capped, price = now[0], (demand - (now[1] or 0)) / now[2]
    return weighed.withColumn("target", F.least(cap.cast("double"), weight * price))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = SHARE, max_repeats: int = MAX_REPEATS,
        block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``docs`` with one struct column ``_mix``: ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``positions`` has an entry for each time the mix takes the document; ``taken`` is that many times its size.
    """
    # The text is part of the key, so that rows without an id, or with the same one, spread over blocks as well.
    size, key = word_count(text_col), F.xxhash64(F.col(id_col), F.col(text_col))
    rows = docs.agg(F.count(F.lit(1))).first()[0]
    block = F.pmod(key, F.lit(max(1, -(-rows // block_rows))))
    narrow = docs.select(F.col(source_col).alias("source"), block.alias("block"), size.alias("size"))
    blocks = pin(narrow.groupBy("source", "block").agg(F.sum("size").alias("block_size")))
    targets = _targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), schedules, share, max_repeats)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("block_start", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        F.col("source").alias("_source"), F.col("block").alias("_of_block"),
        F.struct("block_start", "source_size", "target", "weight_start", "weight_end").alias("_plan"))
    plan = F.col("_plan")

    within = Window.partitionBy(source_col, "_block").orderBy("_key", id_col, "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumns({"_size": size, "_key": key, "_block": block}).withColumn(
        "_before", F.coalesce(F.sum("_size").over(within), F.lit(0)))
    placed = placed.join(starts, F.col(source_col).eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of_block")))
    # The middle of the document in the queue of its source, on the first pass and on each repeat.
    middle = plan["block_start"] + F.col("_before") + F.col("_size") / 2
    queue = F.filter(F.array(*[middle + plan["source_size"] * i for i in range(max_repeats)]),
                     lambda at: (at <= plan["target"]) & (F.col("_size") > 0))
    a, b = plan["weight_start"], plan["weight_end"]
    # Demand up to time t is a*t + (b-a)*t*t/2 out of (a+b)/2; this is its inverse, also where a equals b.
    due = lambda at: (a + b) * (at / plan["target"]) / (a + F.sqrt(a * a + (b * b - a * a) * (at / plan["target"])))
    positions = F.transform(queue, due)
    return placed.withColumn("_mix", F.struct(
        F.col("_size").alias("size"), plan["source_size"].alias("source_size"), plan["target"].alias("target"),
        (F.col("_size") * F.size(positions)).alias("taken"),
        positions.alias("positions"))).select(*docs.columns, "_mix")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken, range-sorted by its position in the training run."""
    columns = [c for c in mixed.columns if c != "_mix"]
    return mixed.select("*", F.explode("_mix.positions").alias("_position")).orderBy("_position").select(*columns)
