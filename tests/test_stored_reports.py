"""Reports from stored tables alone, and rank correlations against pandas."""

from __future__ import annotations

import csv
import glob
import os

import numpy as np
import pandas as pd
import pytest

from conftest import same_rows
from starlens import jobs
from starlens.plans import correlations, stored
from starlens.session import pin


def test_reports_come_from_the_stored_tables_alone(spark, odd_dir, tmp_path):
    location, folder = str(tmp_path / "db"), str(tmp_path / "reports")
    jobs.load_warehouse(spark, odd_dir, location)
    runs = []
    for session in (spark, spark.newSession()):
        counts = dict(map(tuple, jobs.warehouse_reports(session, "nowhere", location, folder).collect()))
        text = {}
        for name, n in counts.items():
            (file,) = glob.glob(os.path.join(folder, f"{name}.csv", "part-*"))
            with open(file, encoding="utf-8", newline="") as lines:
                text[name] = sorted(csv.reader(lines, delimiter=";", quoting=csv.QUOTE_NONE))
            assert len(text[name]) == n + 1
        runs.append((counts, text))
    assert runs[0] == runs[1] and len(runs[0][0]) == 7
    built = jobs.trending_main(spark, odd_dir).count(), jobs.virality_explicit(spark, odd_dir).count()
    assert built == (counts["trending_main"], counts["virality_explicit"])


def test_a_line_break_in_a_region_adds_no_row(spark, tmp_path):
    report = spark.createDataFrame([("North\nEast", 1.5), ("South", None)], "region string, ratio double")
    assert jobs._write_reports({"quoted": report}, str(tmp_path), "comma_quoted") == [("quoted", 2)]


def expected(rows: pd.DataFrame, left, right):
    found = {}
    for a in left:
        for b in right:
            both = rows[[a, b]].astype(float).dropna()
            x, y = both[a].rank(), both[b].rank()
            found[a, b] = len(both), x.corr(y) if x.nunique() > 1 and y.nunique() > 1 else None
    return found


def same(found, exact):
    assert {(a, b): n for a, b, n, _ in found} == {k: n for k, (n, _) in exact.items()}
    for a, b, _, r in found:
        assert r == (None if exact[a, b][1] is None else pytest.approx(exact[a, b][1], abs=1e-9)), (a, b)


def test_rank_correlations_with_ties_and_gaps(spark, monkeypatch):
    monkeypatch.setattr(correlations, "SLICE_VALUES", 50)
    chance = np.random.default_rng(3)
    rows = pd.DataFrame({"a": chance.integers(0, 5, 800), "b": chance.normal(size=800), "c": [1.0] * 800, "d": [None] * 799 + [2.0]})
    rows["e"] = np.where(chance.random(800) < 0.3, np.nan, np.exp(rows.b) + rows.a)
    found = correlations.rank_correlations(spark.createDataFrame(rows), ["a", "e"], ["b", "c", "d"])
    same(map(tuple, found.collect()), expected(rows, ["a", "e"], ["b", "c", "d"]))


def test_lyrics_and_engagement(spark, odd_dir):
    values = pin(jobs.engagement_values(spark, odd_dir)).toPandas()
    found = [tuple(r) for r in jobs.lyrics_engagement(spark, odd_dir).collect()]
    assert len(found) == 30
    same(found, expected(values, jobs.LYRIC_TRAITS, jobs.ENGAGEMENT))
