"""Connected groups, influence and master records against direct solutions on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from starlens import jobs
from starlens.operators import graph, masters


def direct_influence(weights: dict[tuple[int, int], int]) -> dict[int, float]:
    nodes = sorted({a for a, _ in weights})
    at = {a: i for i, a in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in weights.items():
        w[at[a], at[b]] = n
    solution = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w / w.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, solution))


def test_influence_equals_a_direct_solution(spark):
    chance = np.random.default_rng(1)
    weights = {}
    for i in range(1, 300):  # a hub with many partners, a long chain, two stars and pairs of their own
        for a, b in ((0, i), (i, i + 1)) if i < 100 else ((i, 100 + i % 3),) if i < 200 and i > 102 else ((i, i ^ 1),) if i >= 200 else ():
            weights[a, b] = weights[b, a] = int(chance.integers(1, 50))
    found = {r.node: r.influence for r in graph.influence(spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "a long, b long, w long")).collect()}
    exact = direct_influence(weights)
    assert found.keys() == exact.keys() and sum(found.values()) == pytest.approx(1, abs=1e-12)
    assert max(abs(found[a] / exact[a] - 1) for a in exact) < 1e-3


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_network_of_a_catalogue(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    credits = {}
    for row in jobs.bridge_track_artist(spark, data_dir).collect():
        credits.setdefault(row.track_id, set()).add(row.artist_id)
    weights = {}
    for artists in credits.values():
        for a in artists:
            for b in artists - {a}:
                weights[a, b] = weights.get((a, b), 0) + 1
    exact, circle = direct_influence(weights), {a: a for a, _ in weights}
    while any(circle[a] != circle[b] for a, b in weights):
        for a, b in weights:
            circle[a] = circle[b] = min(circle[a], circle[b])
    rows = jobs.collaboration_network(spark, data_dir).collect()
    assert {r.artist_id: (r.partners, r.circle) for r in rows} == {a: (sum(x == a for x, _ in weights), circle[a]) for a in exact}
    assert max(abs(r.influence / exact[r.artist_id] - 1) for r in rows) < 1e-3


def test_a_long_chain_of_records_is_one_artist(spark):
    fields = ", ".join(f"{f} string" for f in masters.MASTER_FIELDS if f != "name")
    # Record i shares its source id with the one before and its name with the one after, or the other way round.
    rows = [(i, f"id{(i + 1) // 2}", f"Name {i // 2}", *[None] * 7) for i in np.random.default_rng(2).permutation(1000).tolist()]
    rows += [(1000, " ", "", "x", *[" "] * 6), (1001, None, None, "y", *[None] * 6)]
    merged = masters.merge_artist_records(spark.createDataFrame(rows, f"line_no long, id_author string, name string, {fields}")).collect()
    assert sorted((r.first_line, r.records) for r in merged) == [(0, 1000), (1000, 1), (1001, 1)]
