"""Continuous ingest of scraped records with exactly-once results across restarts.

Each micro-batch writes only its own rows, under its batch id (``.../batch_id=N``),
with an overwrite, so a batch replayed after a failure replaces its own earlier
output instead of adding to it; the stream checkpoint records which batches are
done.  Upserts by key are read as the reduction by key of every committed batch
folder, so a micro-batch costs in proportion to its own size, never to the size
of the table it updates.  Once enough batches pile up, they are folded into one
compacted base, so reads do not grow with the stream's history either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import numbers
from starlens.operators import enrich
from starlens.operators.staging import stage_tracks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _finished(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(number, path) of the folders ``<prefix>N`` under ``root`` whose write finished, by number."""
    if not path_exists(spark, root):
        return []
    fs, p = _fs(spark, root)
    found = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith(prefix) and fs.exists(st.getPath().suffix("/_SUCCESS")):
            found.append((int(name[len(prefix):]), st.getPath().toString()))
    return sorted(found)


BATCH_PREFIX = "batch_id="
BASE_PREFIX = "compacted_upto="


def live_paths(spark: SparkSession, root: str) -> list[str]:
    """The folders that hold the current rows: the newest compacted base (``compacted_upto=N``)
    and every finished batch after it."""
    bases = _finished(spark, root, BASE_PREFIX)
    upto, head = (bases[-1][0], [bases[-1][1]]) if bases else (-1, [])
    return head + [path for n, path in _finished(spark, root, BATCH_PREFIX) if n > upto]


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Rows of the compacted base and every committed batch after it (an empty frame before the first)."""
    paths = live_paths(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_batch(rows: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch's rows as ``<root>/batch_id=N``; a replay overwrites its own folder."""
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH_PREFIX}{batch_id}")


def compact(spark: SparkSession, root: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame],
            min_batches: int = 16) -> bool:
    """Fold the base and the batches after it into a new base once ``min_batches`` have piled up.

    ``reduce`` must give the same answer on its own output as on its input (a sum by key, a
    distinct, a latest-by-key), so the base stands in for the batches it covers.  Runs only after
    a stream stopped cleanly, when every finished batch is also committed in the stream's
    checkpoint and none can be replayed.  Older folders stay where they are; readers skip them.
    Returns whether a base was written.
    """
    bases = _finished(spark, root, BASE_PREFIX)
    upto = bases[-1][0] if bases else -1
    pending = [n for n, _ in _finished(spark, root, BATCH_PREFIX) if n > upto]
    if len(pending) < max(1, min_batches):
        return False
    reduce(read_batches(spark, root, schema)).write.mode("overwrite").parquet(
        f"{root}/{BASE_PREFIX}{pending[-1]}")
    return True


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Process everything available now, resuming from ``checkpoint``, then stop."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over raw table ``<folder>/<name>.parquet``, a single file or a folder whose new files are picked up."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{folder}/{name}.parquet"
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


# ---- deduplicating track ingest ----------------------------------------------------------------
INGEST_COLUMNS = ["id", "rec_no", "title", "primary_artist", "streams_1month", "scraped_at"]


def keep_first_by_id(df: DataFrame) -> DataFrame:
    """One row per id: the one with the smallest rec_no (repeats collapse)."""
    packed = F.struct(*[F.col(c) for c in INGEST_COLUMNS if c != "id"])
    return df.groupBy("id").agg(F.min_by(packed, "rec_no").alias("r")).select("id", "r.*")


def ingest_tracks(stream: DataFrame, out_root: str, compact_after: int = 16) -> Callable[[], DataFrame]:
    """Start a restartable ingest: staged rows upserted by id into ``<out_root>/staged``, NULL-id rows
    to ``<out_root>/rejected``.  Returns a function reading the current staged table.  Once
    ``compact_after`` batches pile up, the staged rows are folded into one base."""
    staged_root, rejected_root = f"{out_root}/staged", f"{out_root}/rejected"

    def handle(batch: DataFrame, batch_id: int) -> None:
        typed = stage_tracks(batch).select(*INGEST_COLUMNS)
        typed.filter(F.col("id").isNull()).write.mode("overwrite").parquet(f"{rejected_root}/batch_id={batch_id}")
        write_batch(keep_first_by_id(typed.filter(F.col("id").isNotNull())), batch_id, staged_root)

    run_available(stream, handle, f"{out_root}/_checkpoint")
    spark = stream.sparkSession
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("rec_no", T.LongType()),
                           T.StructField("title", T.StringType()), T.StructField("primary_artist", T.StringType()),
                           T.StructField("streams_1month", T.LongType()),
                           T.StructField("scraped_at", T.TimestampType())])
    compact(spark, staged_root, schema, keep_first_by_id, compact_after)
    return lambda: keep_first_by_id(read_batches(spark, staged_root, schema))


# ---- daily totals by scrape day ----------------------------------------------------------------
def utc_day(ts):
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


TOTALS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("records", T.LongType()),
                             T.StructField("streams", T.LongType())])
PAIRS_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("id", T.StringType())])


def add_day_totals(totals: DataFrame) -> DataFrame:
    """Day totals added up by day (also folds already added totals)."""
    return totals.groupBy("day").agg(F.sum("records").cast("bigint").alias("records"),
                                     F.sum("streams").cast("bigint").alias("streams"))


def daily_totals(stream: DataFrame, out_root: str, compact_after: int = 16) -> Callable[[], DataFrame]:
    """Per calendar day (UTC) of ``scraped_at``: records, parsed streams and distinct non-NULL ids.

    No watermark: a late record is counted in its own day however late it arrives.  Each batch
    writes its day totals and its distinct (day, id) pairs under its batch id; the result adds the
    totals and counts the pairs over all batches.
    """
    totals_root, pairs_root = f"{out_root}/totals", f"{out_root}/pairs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(utc_day("scraped_at").alias("day"), "id",
                         numbers.safe_long("streams_1month").alias("streams"))
        write_batch(b.groupBy("day").agg(F.count(F.lit(1)).alias("records"), F.sum("streams").alias("streams")),
                    batch_id, totals_root)
        write_batch(b.filter(F.col("id").isNotNull()).select("day", "id").distinct(), batch_id, pairs_root)

    run_available(stream, handle, f"{out_root}/_checkpoint")
    spark = stream.sparkSession
    compact(spark, totals_root, TOTALS_SCHEMA, add_day_totals, compact_after)
    compact(spark, pairs_root, PAIRS_SCHEMA, lambda df: df.distinct(), compact_after)

    def result() -> DataFrame:
        totals = add_day_totals(read_batches(spark, totals_root, TOTALS_SCHEMA))
        ids = read_batches(spark, pairs_root, PAIRS_SCHEMA).distinct().groupBy("day").agg(
            F.count(F.lit(1)).alias("distinct_ids"))
        return totals.join(ids, "day", "left").select(
            "day", "records", "streams", F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"))

    return result


# ---- latest video statistics -------------------------------------------------------------------
LATEST_COLUMNS = ["video_id", "fetched_at", "batch_no", "pos", "view_count", "like_count", "comment_count"]


def keep_latest_by_video(df: DataFrame) -> DataFrame:
    packed = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "video_id"])
    return (df.groupBy("video_id").agg(F.max_by(packed, F.struct("fetched_at", "batch_no", "pos")).alias("r"))
            .select("video_id", "r.*"))


def latest_stats_stream(stream: DataFrame, out_root: str, compact_after: int = 16) -> Callable[[], DataFrame]:
    """Upsert parsed statistics by video id, newer fetches winning, whatever the arrival order."""
    root = f"{out_root}/stats"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = enrich.parse_video_stats(batch).select(*LATEST_COLUMNS)
        write_batch(keep_latest_by_video(parsed), batch_id, root)

    run_available(stream, handle, f"{out_root}/_checkpoint")
    spark = stream.sparkSession
    schema = T.StructType([T.StructField("video_id", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
                           T.StructField("batch_no", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("view_count", T.LongType()), T.StructField("like_count", T.LongType()),
                           T.StructField("comment_count", T.LongType())])
    compact(spark, root, schema, keep_latest_by_video, compact_after)
    return lambda: keep_latest_by_video(read_batches(spark, root, schema))
