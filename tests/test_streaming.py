"""Streaming ingest survives restarts: new files, replays and late rows give the batch answer."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from starlens.sources.tables import TRACKS_RAW, read_table
from starlens.streaming import ingest


def table_folder() -> str:
    """A data folder whose tracks table is an empty folder of Parquet files."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    os.makedirs(os.path.join(src, "tracks_raw.parquet"))
    return src


def test_file_and_folder_tables_give_the_same_stream(spark, sf001):
    raw = read_table(spark, sf001, "tracks_raw")
    folder, single = tempfile.mkdtemp(prefix="stream-folder-"), tempfile.mkdtemp(prefix="stream-single-")
    raw.repartition(3).write.parquet(os.path.join(folder, "tracks_raw.parquet"))
    raw.limit(5).write.parquet(os.path.join(folder, "tracks_raw_old.parquet"))
    shutil.copy(os.path.join(sf001, "tracks_raw.parquet"), single)
    shutil.copy(os.path.join(sf001, "tracks_raw.parquet"), os.path.join(single, "tracks_raw_old.parquet"))
    days = []
    for src in (folder, single):
        stream = ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW)
        result = ingest.daily_totals(stream, tempfile.mkdtemp(prefix="stream-out-"))
        days.append(sorted(tuple(r) for r in result().collect()))
    assert days[0] == days[1]
    assert sum(r[1] for r in days[0]) == raw.count()


def test_ingest_restart_equals_batch(spark, sf001):
    raw = read_table(spark, sf001, "tracks_raw")
    src = table_folder()
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Late half first: the file order is not the record order.
    raw.filter(F.col("rec_no") >= 1200).coalesce(1).write.parquet(os.path.join(src, "a"))
    part = [f for f in os.listdir(os.path.join(src, "a")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, "a", part), os.path.join(src, "tracks_raw.parquet", "1.parquet"))
    result = ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW), out)
    first = result().count()
    # Then the early half plus a repeat of rows already delivered.
    raw.filter((F.col("rec_no") < 1200) | (F.col("rec_no") % 97 == 0)).coalesce(1).write.parquet(
        os.path.join(src, "b"))
    part = [f for f in os.listdir(os.path.join(src, "b")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, "b", part), os.path.join(src, "tracks_raw.parquet", "2.parquet"))
    ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW), out)
    ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW), out)
    final = {r["id"]: r["rec_no"] for r in result().collect()}
    want = {r["id"]: r["m"] for r in raw.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("rec_no").alias("m")).collect()}
    assert first > 0
    assert final == want


def test_daily_totals_count_late_rows_in_their_day(spark, sf001):
    raw = read_table(spark, sf001, "tracks_raw")
    src = table_folder()
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, cond in enumerate([F.col("rec_no") % 2 == 0, F.col("rec_no") % 2 == 1]):
        raw.filter(cond).coalesce(1).write.parquet(os.path.join(src, str(i)))
        part = [f for f in os.listdir(os.path.join(src, str(i))) if f.endswith(".parquet")][0]
        os.rename(os.path.join(src, str(i), part), os.path.join(src, "tracks_raw.parquet", f"{i}.parquet"))
        result = ingest.daily_totals(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW, 1), out)
    got = {r["day"]: (r["records"], r["distinct_ids"]) for r in result().collect()}
    want = {r["d"]: (r["n"], r["k"]) for r in raw.groupBy(F.to_date("scraped_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("k")).collect()}
    assert got == want


def test_unfinished_batches_are_ignored_and_replays_replace(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="stream-batches-"), "t")
    schema = "id string, rec_no long"
    ingest.write_batch(spark.createDataFrame([("a", 5), ("b", 7)], schema), 0, root)
    ingest.write_batch(spark.createDataFrame([("a", 9)], schema), 1, root)
    ingest.write_batch(spark.createDataFrame([("a", 3)], schema), 1, root)  # replay of batch 1
    ingest.write_batch(spark.createDataFrame([("b", 1)], schema), 2, root)
    os.remove(os.path.join(root, "batch_id=2", "_SUCCESS"))  # as if the writer died before committing
    rows = ingest.read_batches(spark, root, spark.createDataFrame([], schema).schema)
    assert sorted(tuple(r) for r in rows.collect()) == [("a", 3), ("a", 5), ("b", 7)]


def _drop_file(df, src, name):
    df.coalesce(1).write.parquet(os.path.join(src, name))
    part = [f for f in os.listdir(os.path.join(src, name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, name, part), os.path.join(src, "tracks_raw.parquet", f"{name}.parquet"))


def test_compaction_keeps_answers_and_shrinks_reads(spark, sf001):
    """Compacting after every run must give the same upserts and day totals as the batch answer,
    while a reader only opens the base and the batches after it."""
    raw = read_table(spark, sf001, "tracks_raw")
    src = table_folder()
    out = tempfile.mkdtemp(prefix="stream-out-")
    days_out = tempfile.mkdtemp(prefix="stream-days-")
    for i in range(3):
        _drop_file(raw.filter(F.col("rec_no") % 3 == (2 - i)), src, str(i))
        staged = ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW, 1), out,
                                      compact_after=1)
        days = ingest.daily_totals(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW, 1), days_out,
                                   compact_after=1)
    # A repeat of rows already delivered, then a restart with nothing new.
    _drop_file(raw.filter(F.col("rec_no") % 50 == 0), src, "3")
    staged = ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW), out, compact_after=1)
    staged = ingest.ingest_tracks(ingest.stream_table(spark, src, "tracks_raw", TRACKS_RAW), out, compact_after=1)
    assert len(ingest.live_paths(spark, os.path.join(out, "staged"))) == 1
    final = {r["id"]: r["rec_no"] for r in staged().collect()}
    want = {r["id"]: r["m"] for r in raw.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("rec_no").alias("m")).collect()}
    assert final == want
    got = {r["day"]: (r["records"], r["distinct_ids"]) for r in days().collect()}
    want_days = {r["d"]: (r["n"], r["k"]) for r in raw.groupBy(F.to_date("scraped_at").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("k")).collect()}
    assert got == want_days


def test_compaction_waits_for_enough_batches(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="stream-batches-"), "t")
    schema = spark.createDataFrame([], "day string, records long").schema
    for i in range(3):
        ingest.write_batch(spark.createDataFrame([("d", 1)], schema), i, root)

    def add(df):
        return df.groupBy("day").agg(F.sum("records").alias("records"))

    assert not ingest.compact(spark, root, schema, add, min_batches=4)
    assert ingest.compact(spark, root, schema, add, min_batches=3)
    ingest.write_batch(spark.createDataFrame([("d", 5)], schema), 3, root)
    assert [os.path.basename(p) for p in ingest.live_paths(spark, root)] == ["compacted_upto=2", "batch_id=3"]
    assert add(ingest.read_batches(spark, root, schema)).collect()[0]["records"] == 8
