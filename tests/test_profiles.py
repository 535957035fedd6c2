"""Profiles and cluster summaries checked against exact counts, exact ranks and plain pandas."""

from __future__ import annotations

import bisect
import math
import os

import pytest

from conftest import duck_rows
from starlens import jobs
from starlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_column_profile_counts_match_exact_sql(spark, folder):
    got = {(r["table_name"], r["column"]): r for r in jobs.column_profile(spark, folder).collect()}
    for table in ("tracks_raw", "artists_raw"):
        df = read_table(spark, folder, table)
        for f in df.schema.fields:
            rows, nulls, distinct = duck_rows(folder, f'SELECT count(*), count(*) - count("{f.name}"), '
                                                      f'count(DISTINCT "{f.name}") FROM {table}')[0]
            r = got[(table, f.name)]
            assert (r["rows"], r["nulls"], r["distinct_values"]) == (rows, nulls, distinct), (table, f.name)
            assert r["data_type"] == f.dataType.simpleString()
    assert len(got) == sum(len(read_table(spark, folder, t).columns) for t in ("tracks_raw", "artists_raw"))


def _streams(v):
    try:
        return int(float(v)) if v is not None and not math.isnan(float(v)) else 0
    except ValueError:
        return 0


def test_approx_artist_reach_within_promised_error(spark, folder):
    rows = duck_rows(folder, "SELECT primary_artist, id, streams_1month FROM tracks_raw WHERE primary_artist IS NOT NULL")
    ids, streams = {}, {}
    for artist, rid, s in rows:
        ids.setdefault(artist, set())
        if rid is not None:
            ids[artist].add(rid)
        streams.setdefault(artist, []).append(_streams(s))
    got = {r["primary_artist"]: r for r in jobs.approx_artist_reach(spark, folder).collect()}
    assert set(got) == set(ids)
    for artist, r in got.items():
        exact = len(ids[artist])
        assert abs(r["approx_tracks"] - exact) <= 0.05 * exact + 1e-9, artist
        values = sorted(streams[artist])
        n = len(values)
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = math.ceil(p * n)  # 1-based rank of the exact percentile value
            slack = max(1.0, 0.01 * n)
            assert lo < hi and lo + 1 - slack <= target <= hi + slack, (artist, p, v)
