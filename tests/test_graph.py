"""Graph analyses against recursive SQL in DuckDB and a brute-force PageRank."""

from __future__ import annotations

import numpy as np
import pytest

from oracle import check_against_sql, duck
from tripmart.operators import graph_sql as G
from tripmart.operators.analysis_sql import _SCOPED
from tripmart.plans import analysis_jobs as J


@pytest.mark.parametrize("name", ["zone_hop_distance", "strong_route_components"])
def test_matches_recursive_sql(spark, sf001, name):
    check_against_sql(getattr(J, name)(spark, sf001), getattr(G, name.upper() + "_SQL"), sf001)


def test_pagerank_matches_power_iteration(spark, sf001):
    con = duck(sf001)
    nodes = sorted(
        {r[0] for r in con.execute(_SCOPED + "SELECT PUZone FROM scoped UNION SELECT DOZone FROM scoped").fetchall()}
    )
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in con.execute(
        _SCOPED + "SELECT PUZone, DOZone, count(*) FROM scoped WHERE PUZone <> DOZone GROUP BY ALL"
    ).fetchall():
        w[idx[u], idx[v]] = c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        dangling = r[out == 0].sum()
        flow = (w[out > 0] / out[out > 0, None]).T @ r[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            break
        r = new
    got = {row["zone"]: row["rank"] for row in J.zone_flow_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z in nodes:
        assert abs(got[z] - r[idx[z]]) <= 1e-6 * r[idx[z]]
