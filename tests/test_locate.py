"""Finding zones of points: borders, holes, overlaps, and points that are nowhere."""

from __future__ import annotations

import math

from tripmart.operators.locate import locate


def box(low, high):
    return [[low, low], [high, low], [high, high], [low, high], [low, low]]


def test_points_are_located_without_a_shuffle(spark):
    zones = [(1, 10, [[box(0.0, 9000.0), box(3000.0, 3100.0)]]), (2, 20, [[box(100.0, 200.0)], [box(8000.0, 12000.0)]]), (3, 30, [[box(3000.0, 3100.0)]])]
    shapes = spark.createDataFrame(zones, "record_no long, location_id long, geometry array<array<array<array<double>>>>")
    expected = {150.0: 10, 3050.0: 30, 5000.0: 10, 8500.0: 10, 9001.0: 20, 11000.0: 20, 12001.0: None, -1.0: None, math.inf: None}
    rows = [(str(p), p, p) for p in [*expected, math.nan, None]] * 2
    found = locate(spark.createDataFrame(rows, "name string, x double, y double"), shapes)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    wanted = {str(p): zone for p, zone in expected.items()} | {"nan": None, "None": None}
    assert sorted((r.name, r.found_id or 0) for r in found.collect()) == sorted((n, zone or 0) for n, zone in wanted.items() for _ in range(2))
