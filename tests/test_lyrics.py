"""Lyrics measured by hand."""

from __future__ import annotations

import pytest

from starlens.operators import lyrics
from starlens.operators.lyrics import lyrics_statistics


def test_words_and_lines_of_any_kind(spark):
    # Made-up lines and swear words.
    rows = [(1, "L'été, c'est\r\nDARN! darn\r\r--\n1234 é", ["Darn", "two words"], None), (2, "", None, []), (3, None, ["heck"], ["GOSH"]),
            (4, "!!! ...\n\n", None, None), (5, "Heck gosh x", None, None)]
    found = lyrics_statistics(spark.createDataFrame(rows, "rec_no long, lyrics string, swear_it_words array<string>, swear_en_words array<string>"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 3, 8, (1 + 3 + 1 + 3 + 4 + 4 + 4 + 2) / 8, 8 / 3, 2, 0), (2, 0, 0, None, None, 0, 0), (3, None, None, None, None, None, None),
        (4, 0, 0, None, None, 0, 0), (5, 1, 3, 3.0, 3.0, 1, 1)]


@pytest.mark.parametrize("shared", [0, 100])
def test_words_of_the_lyrics_are_never_broadcast(spark, tmp_path, monkeypatch, shared):
    # Made-up lines and swear words, stored in a file as small as files of repetitive text are.
    monkeypatch.setattr(lyrics, "SHARED_WORDS", shared)
    rows = [(i, "darn it\n" * 3, ["Darn"], ["heck"]) for i in range(50)]
    spark.createDataFrame(rows, "rec_no long, lyrics string, swear_it_words array<string>, swear_en_words array<string>").write.parquet(str(tmp_path / "tracks"))
    found = lyrics_statistics(spark.read.parquet(str(tmp_path / "tracks")))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = plan[at + 1:]
            end = next((i for i, other in enumerate(below) if depth(other) <= depth(line)), len(below))
            assert not any("lyrics" in other for other in below[:end])
    assert {tuple(r)[1:] for r in found.collect()} == {(3, 6, 3.0, 2.0, 3, 0)}
