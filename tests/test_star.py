"""Star build semantics on small hand-built records (all names and ids are made up for the test)."""

from __future__ import annotations

import pytest

from starlens.plans import star
from starlens.sources.tables import ARTISTS_RAW, TRACKS_RAW


def tracks(spark, rows):
    full = []
    for r in rows:
        base = {f: None for f in TRACKS_RAW.fieldNames()}
        base.update(r)
        full.append(tuple(base[f] for f in TRACKS_RAW.fieldNames()))
    return spark.createDataFrame(full, TRACKS_RAW)


def artists(spark, rows):
    full = []
    for r in rows:
        base = {f: None for f in ARTISTS_RAW.fieldNames()}
        base.update(r)
        full.append(tuple(base[f] for f in ARTISTS_RAW.fieldNames()))
    return spark.createDataFrame(full, ARTISTS_RAW)


@pytest.fixture(scope="module")
def built(spark):
    t = tracks(spark, [
        dict(rec_no=0, id="x1", id_artist="A1", title="Uno", primary_artist="Ada", featured_artists="Bo, Zed",
             year="2018", month="1", day="10", streams_1month="10", id_album="L1", album_name="First",
             album_release_date="2018-00-00"),
        dict(rec_no=1, id="x2", id_artist="A1", title="Due", primary_artist="Ada", featured_artists="ada,Bo,Bo",
             year="2018.0", month="7", day="1", streams_1month="20", id_album="L1", album_name="Other"),
        dict(rec_no=2, id="x1", id_artist="A1", title="Uno", primary_artist="Ada", year="1999",
             streams_1month="99"),
        dict(rec_no=3, id="x3", id_artist="NOPE", title="Tre", primary_artist="zed", featured_artists="Zèd, Quinn",
             year=None, month=None, day=None, streams_1month="abc"),
        dict(rec_no=4, id=None, id_artist=None, title="Uno ", primary_artist="Ada", year="2019", month="0",
             day="0", streams_1month="1.5e3"),
    ])
    a = artists(spark, [
        dict(line_no=0, id_author="A1", name="Ada", country="Italia", region="Lazio"),
        dict(line_no=1, id_author="B1", name="Bo", region="Lazio"),
        dict(line_no=2, id_author="B2", name="BO ", gender="F"),
        dict(line_no=3, id_author="C1", name=""),
    ])
    return star.StarBuilder(t, a)


def test_kept_tracks_first_per_exact_title_and_artist(built):
    kept = {r["rec_no"]: r["track_id"] for r in built.kept.collect()}
    assert kept == {0: "TR000001", 1: "TR000002", 3: "TR000003", 4: "TR000004"}


def test_artist_ids_and_owners(built):
    dim = {r["artist_id"]: (r["name"], r["from_tracks"]) for r in built.dim_artist.collect()}
    # Named records 1..3 by line; the record with an empty name gets no id; unmatched featured names follow.
    assert dim == {1: ("Ada", False), 2: ("Bo", False), 3: ("BO ", False), 4: ("Zed", True), 5: ("Quinn", True)}


def test_bridge_roles(built):
    b = sorted((r["track_id"], r["artist_id"], r["role"]) for r in built.bridge.collect())
    # 'Bo' and 'BO ' share a key, owned by the later record (3); 'ada' featured on Ada's own track
    # stays one Main row; 'Zèd' matches the featured-only artist 'Zed'; an unknown source id falls
    # back to the smallest artist id with the primary artist's key.
    assert b == [("TR000001", 1, "Main"), ("TR000001", 3, "Featured"), ("TR000001", 4, "Featured"),
                 ("TR000002", 1, "Main"), ("TR000002", 3, "Featured"),
                 ("TR000003", 4, "Main"), ("TR000003", 5, "Featured"),
                 ("TR000004", 1, "Main")]


def test_dim_time_and_fact(built):
    times = {r["date_id"]: (r["full_date"].isoformat() if r["full_date"] else None, r["quarter"], r["season"])
             for r in built.dim_time.collect()}
    assert times[20180110] == ("2018-01-10", 1, "Winter")
    assert times[20180701] == ("2018-07-01", 3, "Summer")
    assert times[20190000] == ("2019-01-01", 0, "Unknown")
    assert times[0] == ("1900-01-01", 0, "Unknown")
    fact = {r["fact_id"]: (r["date_id"], r["streams_1month"], r["main_artist_id"], r["album_id"])
            for r in built.fact_wide().collect()}
    assert fact == {1: (20180110, 10, 1, "L1"), 2: (20180701, 20, 1, "L1"), 3: (0, 0, 4, None),
                    4: (20190000, 1500, 1, None)}


def test_dim_album_first_row(built):
    albums = [(r["album_id"], r["title"], str(r["release_date"])) for r in built.dim_album.collect()]
    assert albums == [("L1", "First", "2018-01-01")]


def test_star_has_no_violations(built):
    tables = {"dim_time": built.dim_time, "dim_artist": built.dim_artist, "dim_album": built.dim_album,
              "dim_sound": built.dim_sound, "dim_track": built.dim_track, "bridge_track_artist": built.bridge,
              "fact_streams": built.fact_wide()}
    assert star.check_constraints(tables).count() == 0


def test_long_texts_stay_out_of_kept_tracks_and_reach_the_track_table(spark):
    records = [{"rec_no": i, "title": f"t{i % 7}", "primary_artist": None if i % 7 == 3 else "Ada", "lyrics": f"la\n{i}"} for i in range(1, 15)]
    # Some records stand in the file twice.
    raw = tracks(spark, records + records[:4])
    built = star.StarBuilder(raw, artists(spark, [{"line_no": 1, "name": "Ada"}]))
    assert not set(star.TEXT_COLUMNS) & set(built.kept.columns)
    assert sorted(map(tuple, built.dim_track.select("track_id", "lyrics").collect())) == [(f"TR{i:06d}", f"la {i}") for i in range(1, 8)]
    assert built.kept.count() == built.fact_wide().count() == 7
