"""Approximate aggregates against exact answers computed in DuckDB, within their stated error."""

from __future__ import annotations

from oracle import duck
from tripmart.operators.analysis_sql import _SCOPED
from tripmart.plans import analysis_jobs as J


def test_distinct_routes_within_five_percent(spark, sf001):
    exact = dict(
        duck(sf001)
        .execute("SELECT PULocationID, count(DISTINCT DOLocationID) FROM ridehail_trips GROUP BY 1")
        .fetchall()
    )
    for r in J.approx_distinct_routes(spark, sf001).collect():
        assert abs(r["approx_distinct_dropoffs"] - exact[r["PULocationID"]]) <= 0.05 * exact[r["PULocationID"]]


def test_distinct_bases_within_tolerance(spark, odd):
    exact = {
        (a, b): c
        for a, b, c in duck(odd)
        .execute(
            "SELECT PULocationID, source_month, count(DISTINCT dispatching_base_num) FROM ridehail_trips GROUP BY 1, 2"
        )
        .fetchall()
    }
    for r in J.approx_distinct_bases_per_zone(spark, odd).collect():
        want = exact[(r["PULocationID"], r["source_month"])]
        assert abs(r["approx_bases"] - want) <= max(0.05 * want, 1 if want < 20 else 0)


def test_heavy_hitters_respect_the_band(spark, sf001):
    con = duck(sf001)
    n = con.execute("SELECT count(*) FROM ridehail_trips").fetchone()[0]
    counts = {(a, b): c for a, b, c in con.execute("SELECT PULocationID, DOLocationID, count(*) FROM ridehail_trips GROUP BY 1, 2").fetchall()}
    got = {(r[0], r[1]): r[2] for r in J.heavy_hitter_routes(spark, sf001).collect()}
    for pair, c in counts.items():
        if c >= 0.005 * n:
            assert pair in got
        if c < 0.004 * n:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - counts[pair]) <= 0.02 * counts[pair]


def test_fare_quantiles_are_observed_fares_with_rank_error_below_one_percent(spark, sf001):
    con = duck(sf001)
    fares = {}
    for region, provider, fare in con.execute(_SCOPED + "SELECT PURegion, provider, fare_amount FROM scoped").fetchall():
        fares.setdefault((region, provider), []).append(fare)
    for r in J.approx_fare_quantiles(spark, sf001).collect():
        vs = sorted(fares[(r["PURegion"], r["provider"])])
        assert r["trip_count"] == len(vs)
        for col, p in (("fare_p25", 0.25), ("fare_p50", 0.5), ("fare_p75", 0.75), ("fare_p95", 0.95)):
            v = r[col]
            assert v in vs
            # With tied fares the rank of v is a range: p must fall in it, give or take 0.01.
            below = sum(1 for x in vs if x < v) / len(vs)
            upto = sum(1 for x in vs if x <= v) / len(vs)
            assert below - 0.01 <= p <= upto + 0.01


def test_sample_estimates_are_close(spark, sf001):
    con = duck(sf001)
    exact = {p: (n, f) for p, n, f in con.execute(_SCOPED + "SELECT provider, count(*), avg(fare_amount) FROM scoped GROUP BY 1").fetchall()}
    rows = J.sampled_provider_summary(spark, sf001).collect()
    assert {r["provider"] for r in rows} <= set(exact)
    for r in rows:
        n, f = exact[r["provider"]]
        # Loose bounds: the stated 5 % / 3 % hold at 10,000+ trips; here groups are smaller.
        assert abs(r["est_trip_count"] - n) <= 0.25 * n
        assert abs(r["est_avg_fare"] - f) <= 0.15 * f
