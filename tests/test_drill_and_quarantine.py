"""Tracks behind cube figures, and records that must not be loaded as they are."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import pytest

from starlens import jobs
from starlens.sources.tables import TRACKS_RAW


@pytest.fixture(scope="module")
def all_facts(spark, odd_dir):
    return {r.fact_id: r for r in jobs.drill_through(spark, odd_dir, {}, {}).collect()}


def test_without_filters_every_fact_appears_once(spark, odd_dir, all_facts):
    facts = {r.fact_id: r for r in jobs.fact_streams(spark, odd_dir).collect()}
    assert all_facts.keys() == facts.keys()
    assert all((all_facts[i].track_id, all_facts[i].streams_1month) == (r.track_id, r.streams_1month) for i, r in facts.items())


@pytest.mark.parametrize("members", [
    {"dim_time.season": ["Summer"]}, {"dim_artist.region": [None, "Lazio"]}, {"dim_album.album_type": [None]},
    {"dim_virality.virality_tier": ["Unknown"]}, {"dim_track.language": []},
])
def test_kept_and_left_out_members_split_the_facts(spark, odd_dir, all_facts, members):
    kept = [r.fact_id for r in jobs.drill_through(spark, odd_dir, keep=members).collect()]
    rest = [r.fact_id for r in jobs.drill_through(spark, odd_dir, leave_out=members).collect()]
    assert sorted(kept + rest) == sorted(all_facts)
    if "dim_artist.region" in members:
        assert set(kept) == {i for i, r in all_facts.items() if r.region in (None, "Lazio")}


def test_streams_add_up_to_their_cell(spark, odd_dir):
    cells = {tuple(json.loads(r.cell)): r.streams for r in jobs.cube_measures(spark, odd_dir, ["dim_time.season", "dim_virality.virality_tier"]).collect()}
    tier = next(t for season, t in cells if season == "Summer")
    found = jobs.drill_through(spark, odd_dir, {"dim_virality.virality_tier": [tier], "dim_time.season": ["Summer"]}).collect()
    assert sum(r.streams_1month for r in found) == cells["Summer", tier]
    with pytest.raises(ValueError):
        jobs.drill_through(spark, odd_dir, {"dim_time.weekday": [1]})


# Made-up records: changed fields, and the faults expected of them.
RECORDS = [
    ({}, {}), ({"id": " "}, {"id": "missing"}), ({"id": None, "year": "abc"}, {"id": "missing", "year": "not a number"}),
    ({"year": " 2020.0 ", "month": "2", "day": "29"}, {}), ({"year": "2021", "month": "2", "day": "29"}, {"date": "no such date"}),
    ({"year": "2021", "month": "0", "day": None}, {}), ({"month": "5"}, {"date": "no such date"}), ({"year": "10000"}, {"date": "no such date"}),
    ({"year": "None", "month": "", "day": " "}, {}), ({"year": "2021", "month": "13"}, {"date": "no such date"}),
    ({"day": "-1", "year": "2021"}, {"day": "out of range"}), ({"swear_it": "-0.5"}, {}), ({"swear_en": "2147483648"}, {"swear_en": "out of range"}),
    ({"swear_en": "2147483647.9"}, {}), ({"streams_1month": "2147483648"}, {}), ({"streams_1month": "9223372036854775808"}, {"streams_1month": "out of range"}),
    ({"streams_1month": "1e30"}, {"streams_1month": "out of range"}), ({"streams_1month": "1.5e3"}, {}), ({"disc_number": "NaN"}, {"disc_number": "not a number"}),
    ({"track_number": "12d"}, {"track_number": "not a number"}), ({"bpm": float("nan"), "popularity": float("-inf")}, {"bpm": "not a number", "popularity": "not a number"}),
    ({"streams_1month": "1e400"}, {"streams_1month": "out of range"}), ({"streams_1month": "1e-400"}, {}),
]


def test_faulty_records_are_set_apart(spark):
    data, out = tempfile.mkdtemp(prefix="tracks-"), tempfile.mkdtemp(prefix="quarantine-")
    rows = [tuple(({"rec_no": i, "id": f"t{i}"} | changed).get(name) for name in TRACKS_RAW.fieldNames()) for i, (changed, _) in enumerate(RECORDS)]
    spark.createDataFrame(rows, TRACKS_RAW).write.parquet(os.path.join(data, "tracks_raw.parquet"))
    found = jobs.quarantine_tracks(spark, data, out).collect()
    expected = {(i, field, problem) for i, (_, faults) in enumerate(RECORDS) for field, problem in faults.items()}
    assert Counter(map(tuple, found)) == Counter(expected)
    assert {r.rec_no for r in spark.read.parquet(os.path.join(out, "clean")).collect()} == {i for i, (_, faults) in enumerate(RECORDS) if not faults}
