"""Operators on small frames built here, including odd rows (NULL keys, ties, repeats)."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F

from starlens.operators import enrich, joins, ordering, quantiles, relational


def test_sequential_ids_gap_free_and_ordered(spark):
    df = spark.range(0, 200_000, 7).withColumnRenamed("id", "pos").repartition(13)
    out = ordering.sequential_ids(df, "pos", "n", bucket_width=1000).orderBy("pos").collect()
    assert [r["n"] for r in out] == list(range(1, len(out) + 1))


def test_sequential_ids_text_order(spark):
    df = spark.createDataFrame([(s,) for s in ["b", "a", "ab", "Z", "zz", "a0"]], "v string")
    out = ordering.sequential_ids(df, "v", "n", start=0).orderBy("n").collect()
    assert [r["v"] for r in out] == sorted(["b", "a", "ab", "Z", "zz", "a0"])


def test_text_keys_with_one_hot_prefix_number_in_small_slices(spark):
    """Most keys share one prefix; slices of 50 rows must still give the sorted, gap-free order."""
    rng = np.random.default_rng(9)
    keys = {"hot" + "".join(rng.choice(list("abcxyz019"), 6)) for _ in range(900)}
    keys |= {"".join(rng.choice(list("ABCmnq"), 4)) for _ in range(100)}
    df = spark.createDataFrame([(k,) for k in keys], "v string").repartition(7)
    out = ordering._range_numbered(df, ["v"], "n", start=1, slice_rows=50).orderBy("n").collect()
    assert [r["v"] for r in out] == sorted(keys)
    assert [r["n"] for r in out] == list(range(1, len(keys) + 1))


def test_first_seen_ids_null_is_a_key(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b"), (5, None)], "o int, k string")
    out = ordering.first_seen_ids(df, "k", "o", "id").orderBy("o").collect()
    assert [r["id"] for r in out] == [1, 2, 3, 1, 2]


def test_dedupe_keep_first_null_equals_null(spark):
    df = spark.createDataFrame([(3, "t", None), (1, "t", None), (2, "t", "a"), (4, "T", None)],
                               "rec_no long, title string, artist string")
    kept = sorted(r["rec_no"] for r in ordering.dedupe_keep_first(df, ["title", "artist"], "rec_no").collect())
    assert kept == [1, 2, 4]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.lognormal(3, 2, 5000)) + [5.0] * 800
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 1.0), ("h", None)], "k string, v double")
    out = {r["k"]: r for r in quantiles.exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.9], buckets=16).collect()}
    for i, p in enumerate([0.25, 0.5, 0.9]):
        assert out["g"][f"q{i}"] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)
    assert out["h"]["q1"] == 1.0 and out["h"]["n"] == 1


def test_exact_quantiles_refine_large_buckets(spark):
    """A tiny per-task bound forces buckets to be cut again (6,000 values in 8 buckets, then 8
    more, before a bucket fits 100 rows); ties, a hot value and a one-value group must still
    give the exact interpolated quantiles."""
    rng = np.random.default_rng(11)
    groups = {
        "skewed": list(rng.normal(0, 1, 3000)) + [0.0] * 2000 + list(rng.integers(0, 5, 1000).astype(float)),
        "wide": list(rng.lognormal(1, 3, 2500)),
        "one": [7.5],
        "pair": [1.0, 3.0],
    }
    rows = [(k, float(x)) for k, xs in groups.items() for x in xs] + [("wide", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["k"]: r for r in quantiles.exact_quantiles(df, ["k"], "v", probs, buckets=8, max_rank_rows=100)
           .collect()}
    for k, xs in groups.items():
        assert got[k]["n"] == len(xs)
        for i, p in enumerate(probs):
            assert got[k][f"q{i}"] == pytest.approx(float(np.quantile(xs, p)), rel=1e-12, abs=1e-12), (k, p)


def test_lookup_strict_fails_on_missing_key(spark):
    rows = spark.createDataFrame([(1, 10), (2, 11)], "fact_id long, k long")
    dim = spark.createDataFrame([(10, "x")], "k long, name string")
    with pytest.raises(Exception, match="lookup failed"):
        joins.lookup_strict(rows, dim, "k", ["name"]).collect()
    ok = joins.lookup_strict(rows.filter("k = 10"), dim, "k", ["name"]).collect()
    assert [tuple(r) for r in ok] == [(1, 10, "x")]


def test_merge_join_null_equals_null(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 3), ("y", 4)], "k string, b int")
    assert [tuple(r) for r in joins.merge_join(a, b, ["k"]).collect()] == [(None, 1, 3)]


def test_best_candidate_rules(spark):
    # Made-up registry answers for the test.
    def cand(i, score, typ="Person", country=None, dis=None, area=None, aliases=None):
        return (f"id{i}", f"n{i}", score, typ, country, dis, (area,) if area else None,
                [(a,) for a in aliases] if aliases else None)
    rows = [("A", [cand(1, 80)]), ("B", [cand(1, 41, country="IT")]), ("C", [cand(1, 100, typ="Group")]),
            ("D", [cand(1, 90), cand(2, 90)]), ("E", [cand(1, 75, aliases=["e"])]),
            ("F", [cand(1, 10)] * 5 + [cand(9, 100)]), ("G", None)]
    from starlens.sources.tables import ARTIST_CANDIDATES
    df = spark.createDataFrame(rows, ARTIST_CANDIDATES)
    got = {r["artist_name"]: (r["candidate_id"], r["points"]) for r in enrich.best_candidate(df).collect()}
    assert got["A"] == (None, None)
    assert got["B"] == ("id1", 81)
    assert got["C"] == (None, None)
    assert got["D"] == ("id1", 90)
    assert got["E"] == ("id1", 85)
    assert got["F"] == (None, None)
    assert got["G"] == (None, None)


def test_resolve_hierarchy_cycle_and_depth(spark):
    links = [("a", 0, "part of", "backward", "b", "Roma", "Subdivision"),
             ("b", 0, "part of", "forward", "z", "Child", "District"),
             ("b", 1, "part of", "backward", "c", "Lazio", "Region"),
             ("c", 0, "part of", "backward", "d", "Italy", "Country"),
             ("x", 0, "part of", "backward", "y", "Y", "Subdivision"),
             ("y", 0, "part of", "backward", "x", "X", "Subdivision"),
             ("p1", 0, "part of", "backward", "p2", "P2", "Municipality")]
    links += [(f"p{i}", 0, "part of", "backward", f"p{i + 1}", f"P{i + 1}", "Subdivision") for i in range(2, 7)]
    links.append(("p7", 0, "part of", "backward", "p8", "Far", "Country"))
    from starlens.sources.tables import AREA_LINKS
    edges = spark.createDataFrame(links, AREA_LINKS)
    starts = spark.createDataFrame([("a",), ("x",), ("p1",), ("q",)], "area_id string")
    got = {r["area_id"]: tuple(r)[1:] for r in enrich.resolve_hierarchy(starts, edges).collect()}
    assert got["a"] == ("Roma", "Lazio", "Italy")
    assert got["x"] == ("Y", None, None)
    assert got["p1"] == ("P2", None, None)
    assert got["q"] == (None, None, None)


def test_merge_keeps_old_on_null_and_override_clears(spark):
    artists = spark.createDataFrame([(1, "Ada", "1990", None, None, None, "Italy", None)],
                                    "line_no long, name string, birth_date string, birth_place string, "
                                    "province string, region string, country string, nationality string")
    fetched = spark.createDataFrame([(1, None, "Roma", None, "Lazio", "Italia")],
                                    "line_no long, f_birth_date string, f_birth_place string, f_province string, "
                                    "f_region string, f_country string")
    m = enrich.merge_enrichment(artists, fetched).first()
    assert (m["birth_date"], m["birth_place"], m["region"], m["country"], m["nationality"], m["updated"]) == (
        "1990", "Roma", "Lazio", "Italia", "Italiana", True)
    overrides = spark.createDataFrame([(" ADA ", None, "RM", "Lazio", "Italia")],
                                      "name string, birth_place string, province string, region string, country string")
    o = enrich.apply_overrides(artists, overrides).first()
    assert (o["birth_place"], o["province"], o["country"], o["nationality"], o["overridden"]) == (
        None, "RM", "Italia", "Italiana", True)


def test_conditional_split_first_match_wins(spark):
    from starlens.operators.relational import conditional_split
    df = spark.range(6)
    parts = conditional_split(df, [("even", F.col("id") % 2 == 0), ("small", F.col("id") < 3)])
    assert sorted(r[0] for r in parts["even"].collect()) == [0, 2, 4]
    assert sorted(r[0] for r in parts["small"].collect()) == [1]
    assert sorted(r[0] for r in parts["default"].collect()) == [3, 5]


def test_same_rows_sees_missing_repeated_and_shifted_values(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "a string, b string, c array<string>")
    one, two = ("x", None, ["y"]), ("x", "z", None)
    assert relational.same_rows(table(one, two, two), table(two, one, two))
    for other in ([one, two], [one, one, two], [(None, "x", ["y"]), two, two], [("x", None, ["y", None]), two, two]):
        assert not relational.same_rows(table(one, two, two), table(*other))
