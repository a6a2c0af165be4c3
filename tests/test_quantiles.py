"""Exact order statistics against a brute-force sort, forcing several narrowing rounds."""

from __future__ import annotations

import math
import random

from tripmart.operators.quantiles import exact_percentiles, kth_values


def _rows():
    rnd = random.Random(7)
    rows = []
    # One hot group with most rows, ties, negatives and a huge outlier; odd rows with NULL and NaN.
    for _ in range(3000):
        rows.append(("hot", float(rnd.choice([rnd.randint(-50, 50), rnd.random() * 10, 3.0]))))
    rows.append(("hot", 1e12))
    for i in range(7):
        rows.append(("cold", float(i % 3)))
    rows += [("cold", None), ("cold", float("nan")), ("single", 5.0)]
    return rows


def test_kth_values_match_sorting(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    by_group = {}
    for g, v in _rows():
        if v is not None and not math.isnan(v):
            by_group.setdefault(g, []).append(v)
    targets = [(g, k) for g, vs in by_group.items() for k in {0, len(vs) // 3, len(vs) // 2, len(vs) - 1}]
    t = spark.createDataFrame(targets, "g string, rank long")
    got = {(r["g"], r["rank"]): r["value"] for r in kth_values(df, ["g"], "v", t, buckets=4, small=10).collect()}
    for g, k in targets:
        assert got[(g, k)] == sorted(by_group[g])[k]


def test_percentiles_interpolate_between_ranks(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4)], "g string, v double")
    row = exact_percentiles(df, ["g"], "v", [0.5, 0.9]).collect()[0]
    assert row["n"] == 4 and row["p_0"] == 2.5 and abs(row["p_1"] - 3.7) < 1e-12
