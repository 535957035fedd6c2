"""Boundary cases of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.functions import bands, dates, numbers, text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,key", [("  Zoè-B. ", "zoe b"), ("D’Orò", "d'oro"), ("", None), (".", ""),
                                     ("A`b", "a'b"), ("Ｆｕｌｌ", "full"), ("x\t\ty", "x y")])
def test_name_key(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "n string")
    assert text.name_keys(df, "n").first()["name_key"] == key


@pytest.mark.parametrize("raw,value", [(" x ", "x"), (" None ", None), ("none", "none"), ("", None), (None, None)])
def test_null_tokens(spark, raw, value):
    assert one(spark, text.null_tokens, raw) == value


@pytest.mark.parametrize("raw,value", [("12.7", 12), ("-12.7", -12), ("abc", 0), ("nan", 0), (None, 0),
                                       ("2019.0", 2019), ("1.5e3", 1500), ("", 0), ("n/a", 0), ("-", 0)])
def test_safe_long(spark, raw, value):
    assert one(spark, numbers.safe_long, raw) == value


def test_clean_text(spark):
    assert one(spark, text.clean_text, "a\r\nb\nc") == "a b c"
    assert one(spark, text.clean_text, None) == ""


@pytest.mark.parametrize("raw,value", [("1990", dt.date(1990, 1, 1)), ("1990-00-00", dt.date(1990, 1, 1)),
                                       ("1990-05-00", dt.date(1990, 5, 1)), ("1990-05", None), (" 2001-02-03 ",
                                       dt.date(2001, 2, 3)), ("2021-02-30", None), ("unknown", None), (None, None)])
def test_clean_date(spark, raw, value):
    assert one(spark, dates.clean_date, raw) == value


def test_date_key_parts(spark):
    df = spark.createDataFrame([(2019, 0, 0), (2019, 12, 0), (0, 3, 4)], "y int, m int, d int")
    rows = df.select(dates.date_key("y", "m", "d").alias("k"), dates.key_date("y", "m", "d").alias("dt"),
                     dates.quarter("m").alias("q"), dates.season("m").alias("s")).collect()
    assert tuple(rows[0]) == (20190000, dt.date(2019, 1, 1), 0, "Unknown")
    assert tuple(rows[1]) == (20191200, dt.date(2019, 12, 1), 4, "Winter")
    assert rows[2]["dt"] is None


@pytest.mark.parametrize("views,tier", [(99999.9, "Niche"), (1e5, "Emerging"), (50_000_000.0, "Global Hit"),
                                        (None, "Unknown"), (9_999_999.0, "Trending"), (10_000_000.0, "Mainstream")])
def test_virality_tier(spark, views, tier):
    assert one(spark, bands.virality_tier, views, "double") == tier


def test_bands(spark):
    assert one(spark, bands.vulgarity_band, 20, "int") == "Extreme (>15)"
    assert one(spark, bands.vulgarity_band, 3, "int") == "Low (1-3)"
    assert one(spark, bands.vulgarity_band, 0, "int") == "Clean (0)"
    assert one(spark, bands.lyrical_density, 615.0, "double") == "Verbose Rap (>615)"
    assert one(spark, bands.vocabulary_band, 4.2, "double") == "Average"
    assert one(spark, bands.sentence_flow, 10.0, "double") == "Standard Flow"
    assert one(spark, bands.duration_band, 270000.0, "double") == "Long/Extended (> 4:30)"
    assert one(spark, bands.duration_band, None, "double") == "Unknown"


def test_role_weight_and_key(spark):
    df = spark.createDataFrame([("TR000001", 7, "Main"), ("TR000002", 8, "Featured"), ("TR000003", 9, "x")],
                               "t string, a bigint, r string")
    rows = df.select(bands.bridge_key("t", "a").alias("k"), bands.role_weight("r").alias("w")).collect()
    assert rows[0]["k"] == "TR000001 - 7"
    assert [float(r["w"]) for r in rows] == [0.8, 0.2, 0.0]


def test_geo_labels(spark):
    df = spark.createDataFrame([("Italy", None, "", None), ("France", "", None, " "), (None, None, None, None),
                                ("Italia", "Lazio", None, None)], "c string, r string, p string, b string")
    labels = [tuple(r) for r in df.select(*bands.geo_labels("c", "r", "p", "b")).collect()]
    assert labels[0] == ("Italy", "Unknown (Italy)", "Unknown (Italy)", "Unknown (Italy)")
    assert labels[1] == ("France", "France", "France", "France")
    assert labels[2] == ("Unknown", "Unknown", "Unknown", "Unknown")
    assert labels[3] == ("Italia", "Lazio", "Unknown (Lazio)", "Unknown (Lazio)")


def test_render_list(spark):
    df = spark.createDataFrame([(["a", "b"],), (None,), (["it's"],), ([],)], "l array<string>")
    assert [r[0] for r in df.select(text.render_list("l")).collect()] == ["['a', 'b']", "[]", '["it\'s"]', "[]"]


def test_split_names(spark):
    df = spark.createDataFrame([(" A , b,, c ,",), (None,), ("",)], "f string")
    assert [r[0] for r in df.select(text.split_names("f")).collect()] == [["A", "b", "c"], [], []]


@pytest.mark.parametrize("raw,value", [("12d", 0), ("12f", 0), ("0x1p3", 0), ("1.2345e+05", 123450), (" 7 ", 7), ("NaN", 0),
                                       ("9007199254740993", 9007199254740993), ("-12.7", -12), ("1e40", 0)])
def test_numbers_are_read_exactly(spark, raw, value):
    assert one(spark, numbers.safe_long, raw) == value
