"""Exact percentiles of large groups. All rows are made up for the tests."""

import math
import random

import pytest

from clusterlens.operators import selection


def interpolated(values, q):
    at = q * (len(values) - 1)
    low = values[math.floor(at)]
    return low + (values[math.ceil(at)] - low) * (at - math.floor(at))


@pytest.mark.parametrize("sorted_rows", [5, 60, 10_000])
def test_percentiles_are_exact_however_few_rows_a_task_sorts(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(selection, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(selection, "RANGES", 8)
    rng = random.Random(1)
    groups = {
        "even": [rng.random() for _ in range(400)],
        "skewed": [math.exp(rng.gauss(0, 9)) for _ in range(300)],
        "ties": [float(rng.choice([1, 1, 1, 2, 900])) for _ in range(200)],
        "same": [7.5] * 50,
        "one": [-3.0],
        None: [float(-i) for i in range(31)],
    }
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("empty", None)]
    table = spark.createDataFrame(rows, "kind string, v double").repartition(3)
    quantiles = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    got = {r["kind"]: [r[name] for name in quantiles] for r in selection.exact_percentiles(table, "kind", "v", quantiles).collect()}
    assert got == {k: pytest.approx([interpolated(sorted(v), q) for q in quantiles.values()]) for k, v in groups.items()}
    got = {r["kind"]: [r[name] for name in quantiles] for r in selection.exact_percentiles(table, "kind", "v", quantiles, interpolate=False).collect()}
    assert got == {k: [sorted(v)[max(math.ceil(q * len(v)) - 1, 0)] for q in quantiles.values()] for k, v in groups.items()}
