"""Jobs that write files or tables: row counts against DuckDB, exact read-backs and brute force."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from conftest import duck_rows
from starlens import jobs
from starlens.operators import enrich
from starlens.sources.tables import read_table
from starlens.plans import star_sql

KEPT_SQL = "SELECT count(*) FROM (SELECT DISTINCT title, primary_artist FROM tracks_raw)"
STAR_TABLE_SQL = {
    "dim_time": star_sql.DIM_TIME_SQL, "dim_artist": star_sql.DIM_ARTIST_SQL,
    "bridge_track_artist": star_sql.BRIDGE_TRACK_ARTIST_SQL, "dim_album": star_sql.DIM_ALBUM_SQL,
    "dim_sound": star_sql.DIM_SOUND_SQL, "dim_track": star_sql.DIM_TRACK_SQL,
}
TABLES = ["dim_time", "dim_artist", "dim_album", "dim_sound", "dim_track", "bridge_track_artist", "dim_virality",
          "fact_streams"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def expected_counts(folder):
    want = {t: len(duck_rows(folder, sql)) for t, sql in STAR_TABLE_SQL.items()}
    want["fact_streams"] = duck_rows(folder, KEPT_SQL)[0][0]
    return want


def test_build_warehouse_counts(spark, folder):
    got = dict(jobs.build_warehouse(spark, folder).collect())
    assert set(got) == set(TABLES)
    for t, n in expected_counts(folder).items():
        assert got[t] == n, t
    assert got["dim_virality"] >= 1


def test_staging_csv_and_warehouse_load_keep_every_row(spark, folder):
    want = dict(jobs.build_warehouse(spark, folder).collect())
    assert dict(jobs.export_staging_csv(spark, folder).collect()) == want
    loaded = {r["table_name"]: r["rows"] for r in jobs.load_warehouse(spark, folder).collect()}
    assert loaded == want


def test_sample_clones_are_empty_with_same_columns(spark, folder):
    rows = jobs.clone_and_truncate_sample_tables(spark, folder).collect()
    widths = {t: len(df.columns) for t, df in jobs.star_builder(spark, folder).tables().items()}
    assert {r["table_name"] for r in rows} == {f"{t}_sample" for t in TABLES}
    for r in rows:
        assert r["rows"] == 0
        assert r["columns"] == widths[r["table_name"][: -len("_sample")]]


def test_stage_json_holds_every_kept_track(spark, folder):
    assert jobs.export_stage_json(spark, folder).first()["rows"] == duck_rows(folder, KEPT_SQL)[0][0]


def test_artists_xml_holds_every_repaired_record(spark, folder):
    n = jobs.repair_artist_places(spark, folder).count()
    assert jobs.export_artists_xml(spark, folder).first()["rows"] == n


def _lines(path):
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, encoding="utf-8") as fh:
        return fh.read().splitlines()


def test_report_files_in_report_order_with_decimal_commas(spark, folder):
    out = {os.path.basename(r["path"]): (r["path"], r["rows"]) for r in jobs.report_export(spark, folder).collect()}
    ratio = jobs.region_mood_ratio(spark, folder).collect()
    path, n = out["region_mood_ratio.csv"]
    lines = _lines(path)
    assert n == len(ratio) == len(lines) - 1
    assert lines[0] == "mood;region;streams_local;streams_tot_mood;streams_others;ratio"
    keys = [tuple(x.split(";")[:2]) for x in lines[1:]]
    assert keys == sorted(keys, key=lambda k: (k[0] != "", k[0], k[1] != "", k[1]))
    for line in lines[1:]:
        assert "." not in line.split(";")[5]
    path, n = out["season_ratio.csv"]
    lines = _lines(path)
    assert n == jobs.season_ratio(spark, folder).count() == len(lines) - 1
    assert all(x.startswith('"') for x in lines)


def test_positional_join_pairs_by_rank(spark, folder):
    stats = sorted((r["batch_no"], r["pos"], r["video_id"], r["view_count"])
                   for r in enrich.parse_video_stats(read_table(spark, folder, "video_responses")).collect())
    kept = duck_rows(folder, KEPT_SQL)[0][0]
    want = [(f"TR{i:06d}", f"TR{i:06d}", s[2], s[3]) for i, s in enumerate(stats[:kept], start=1)]
    got = sorted(tuple(r) for r in jobs.positional_join(spark, folder).collect())
    assert got == want


REPORTS = ["songs_per_artist_year", "season_ratio", "region_mood_ratio", "trending_main", "trending_featured",
           "virality_explicit", "collaboration_lift"]


def test_whole_run_loads_every_table_and_writes_every_report(spark, folder):
    got = dict(jobs.build_and_report(spark, folder).collect())
    assert set(got) == {f"table:{t}" for t in TABLES} | {f"report:{r}" for r in REPORTS}
    kept = duck_rows(folder, KEPT_SQL)[0][0]
    # Imputing and clustering change feature values and moods, never which records are kept.
    assert got["table:fact_streams"] == kept and got["table:dim_sound"] == kept and got["table:dim_track"] == kept
    assert all(n > 0 for n in got.values())
