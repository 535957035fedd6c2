"""Moods and stream forecasts against plain rules, on held-out rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens import jobs
from starlens.plans import predictions


@pytest.fixture(scope="module")
def moods(spark, sf001):
    return {r.track_id: r for r in jobs.classify_moods(spark, sf001).collect()}


def test_held_out_tags_and_few_tags(spark):
    chance = np.random.default_rng(0)
    rows = [(i, float(chance.normal(i % 2, 0.2)), float(chance.normal()), "ab"[i % 2], i % 5 == 0) for i in range(200)]
    name = "id int, x double, y double, tag string, held boolean"
    run = lambda data: {r.id: r.predicted for r in predictions.classify(spark.createDataFrame(data, name), ["x", "y"], "tag", ~F.col("held")).collect()}
    found = run(rows)
    assert np.mean([found[i] == "ab"[i % 2] for i in range(0, 200, 5)]) > 0.9
    assert run([(i, x, y, "other" if held else tag, held) for i, x, y, tag, held in rows]) == found
    assert set(run([(i, x, y, "a", held) for i, x, y, _, held in rows]).values()) == {"a"}
    assert set(run([(i, x, y, tag, True) for i, x, y, tag, _ in rows]).values()) == {None}


def _error(pairs):
    return np.mean([abs(math.log1p(a) - math.log1p(b)) for a, b in pairs])


def test_forecast_of_tracks(spark, sf001):
    found = jobs.forecast_streams(spark, sf001).collect()
    kept = jobs.star_builder(spark, sf001).kept.select("track_id", "scraped_at", "streams_1month").collect()
    first = max(r.scraped_at for r in kept) - dt.timedelta(days=30)
    assert {r.track_id for r in found} >= {r.track_id for r in kept if r.scraped_at > first + dt.timedelta(days=1)}
    assert all(r.forecast >= 0 and (r.streams is None or r.streams >= 0) for r in found)
    new = {r.track_id for r in found}
    earlier = []
    for r in kept:
        try:
            value = float(r.streams_1month or "")
        except ValueError:
            continue
        if r.track_id not in new and math.isfinite(value) and value >= 0:
            earlier.append(math.trunc(value))
    known = [r for r in found if r.streams is not None]
    assert _error((r.streams, r.forecast) for r in known) <= 1.05 * _error((r.streams, np.median(earlier)) for r in known)


def test_forecast_learns_groups_and_attributes_but_not_from_new_rows(spark):
    chance = np.random.default_rng(1)
    level, rows = chance.normal(8, 2, 40), []
    for i in range(3000):
        group, x = int(chance.integers(0, 40)), float(chance.normal())
        rows.append((i, None if i % 50 == 0 else group, None if i % 7 == 0 else x, int(math.exp(level[group] + x + chance.normal(0, 0.3))), i < 2500))
    name = "id int, artist int, x double, streams bigint, earlier boolean"
    run = lambda data: {r.id: r.forecast for r in predictions.forecast(
        spark.createDataFrame(data, name), "artist", ["x"], "streams", F.col("earlier")).collect()}
    found = run(rows)
    assert found.keys() == set(range(2500, 3000))
    median = np.median([r[3] for r in rows[:2500]])
    assert _error((r[3], found[r[0]]) for r in rows[2500:]) < 0.4 * _error((r[3], median) for r in rows[2500:])
    assert run([(i, g, x, s if e else 7 * i, e) for i, g, x, s, e in rows]) == pytest.approx(found)
    assert set(run([(i, g, x, None, e) for i, g, x, s, e in rows]).values()) == {0.0}
    assert list(run([(i, g, x, 20, e) for i, g, x, s, e in rows]).values()) == pytest.approx([20.0] * 500)
