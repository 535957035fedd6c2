"""Nearest neighbours against brute force, with many equal rows among them."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from starlens.operators import neighbours


def check(found, points: dict[str, np.ndarray], k: int) -> None:
    by_row = defaultdict(list)
    for row, other, position, distance in found:
        by_row[row].append((position, distance, other))
    assert by_row.keys() == (points.keys() if len(points) > 1 else set())
    ids, x = list(points), np.stack(list(points.values()))
    for i, row in enumerate(ids):
        true = np.sqrt(((x - x[i])**2).sum(axis=1))
        own = sorted(by_row[row])
        assert [p for p, _, _ in own] == list(range(1, min(k, len(ids) - 1) + 1)) and row not in {o for _, _, o in own}
        assert len({o for _, _, o in own}) == len(own) and [d for _, d, _ in own] == pytest.approx(np.sort(np.delete(true, i))[:k].tolist())
        assert all((d, o) <= (e, q) for (_, d, o), (_, e, q) in zip(own, own[1:]))


@pytest.mark.parametrize("n, cell", [(1500, 60), (200, 4096), (7, 2), (1, 5)])
def test_neighbours_equal_brute_force(spark, monkeypatch, n, cell):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell)
    chance = np.random.default_rng(n)
    x = chance.normal(size=(n, 3)) + chance.integers(0, 4, (n, 1)) * 2
    x[: n // 3] = x[0]  # a third of all rows are equal
    x[n // 3: n // 2] = np.round(x[n // 3: n // 2])
    points = {f"r{i:05}": row for i, row in enumerate(x)}
    rows = spark.createDataFrame([(i, *map(float, row)) for i, row in points.items()], "id string, a double, b double, c double")
    check(map(tuple, neighbours.nearest_neighbours(rows, "id", ["a", "b", "c"]).collect()), points, 10)
