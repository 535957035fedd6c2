"""Dashboard tables on small handmade star rows, checked against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from conftest import same_rows
from starlens.plans import cube
from starlens.sources.tables import AUDIO_FEATURES

# fact_id, track_id, main_artist_id, streams_1month, year, mood; ties, a NULL stream, an
# unresolved artist, an undated fact and a NULL mood on purpose.
FACTS = [
    (1, "TR000001", 1, 500, 2020, "happy"), (2, "TR000002", 1, 500, 2021, "sad"),
    (3, "TR000003", 2, 900, 2020, "happy"), (4, "TR000004", 3, None, 2019, "calm"),
    (5, "TR000005", None, 700, 0, None), (6, "TR000006", 2, 100, 2021, "sad"),
    (7, "TR000007", 3, 50, 2019, "calm"),
]
TITLES = [(t, f"title {t[-1]}") for _, t, *_ in FACTS]
# artist_id, name, country, region: NULL and blank places show as Unknown.
ARTISTS = [(1, "a", "Italia", "Lazio"), (2, "b", "Italia", " "), (3, "c", None, None), (4, "d", "Italia", "Lazio")]


def _sounds():
    rng = np.random.default_rng(3)
    return [(i + 1, *[float(x) for x in rng.normal(size=len(AUDIO_FEATURES))]) for i in range(len(FACTS))]


@pytest.fixture(scope="module")
def tables(spark):
    fact = spark.createDataFrame(FACTS, "fact_id long, track_id string, main_artist_id long, streams_1month long, "
                                        "year int, mood string")
    tracks = spark.createDataFrame(TITLES, "track_id string, title string")
    artists = spark.createDataFrame(ARTISTS, "artist_id long, name string, country string, region string")
    sounds = spark.createDataFrame(_sounds(), "sound_id long, " + ", ".join(f"{f} double" for f in AUDIO_FEATURES))
    return cube.dashboard_tables(fact, tracks, artists, sounds, top_n=3)


def test_top_tracks_and_artists(tables):
    ranked = sorted(FACTS, key=lambda r: (r[3] is None, -(r[3] or 0), r[1]))[:3]
    title = dict(TITLES)
    assert [tuple(r) for r in tables["top_tracks"].collect()] == [(r[1], title[r[1]], r[3]) for r in ranked]
    sums = defaultdict(int)
    for _, _, art, s, *_ in FACTS:
        if art is not None and s is not None:
            sums[art] += s
    names = {a: n for a, n, *_ in ARTISTS}
    want = sorted(sums.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert [tuple(r) for r in tables["top_artists"].collect()] == [(a, s, names[a]) for a, s in want]


def test_yearly_trend_and_mood_share(tables):
    years = defaultdict(lambda: [0, 0])
    moods = defaultdict(int)
    for _, _, _, s, y, mood in FACTS:
        if y != 0:
            years[y][0] += s or 0
            years[y][1] += 1
        moods[mood] += s or 0
    assert [tuple(r) for r in tables["yearly_trend"].collect()] == [(y, v[0], v[1]) for y, v in sorted(years.items())]
    total = sum(moods.values())
    want = [(m, s, s / total) for m, s in moods.items()]
    assert same_rows([tuple(r) for r in tables["mood_share"].collect()], want) is None


def test_feature_correlation_matches_numpy(tables):
    m = np.array([r[1:] for r in _sounds()])
    c = np.corrcoef(m, rowvar=False)
    want = [(a, b, float(c[i, j])) for i, a in enumerate(AUDIO_FEATURES) for j, b in enumerate(AUDIO_FEATURES) if j > i]
    got = [tuple(r) for r in tables["feature_correlation"].collect()]
    assert len(got) == 28
    assert same_rows(got, want, rel=1e-9, abs_tol=1e-12) is None
    assert all(-1.0 - 1e-12 <= r[2] <= 1.0 + 1e-12 and not math.isnan(r[2]) for r in got)


def test_artists_by_place_counts_every_artist(tables):
    def label(v):
        return "Unknown" if v is None or v.strip() == "" else v

    counts = defaultdict(int)
    for _, _, country, region in ARTISTS:
        counts[(label(country), label(region))] += 1
    got = [tuple(r) for r in tables["artists_by_place"].collect()]
    assert same_rows(got, [(c, r, n) for (c, r), n in counts.items()]) is None
    assert [r[2] for r in got] == sorted((r[2] for r in got), reverse=True)
