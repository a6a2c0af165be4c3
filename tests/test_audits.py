"""Previews, stage schemas and the order of sorted results."""

from __future__ import annotations

from tripmart.operators import audit
from tripmart.plans import study_jobs as J


def test_stage_schemas_list_every_column_in_order(spark, sf0001):
    rows = [tuple(r) for r in J.stage_schemas(spark, sf0001).collect()]
    stages = {}
    for stage, position, name, kind in rows:
        stages.setdefault(stage, []).append((position, name, kind))
    assert set(stages) == {
        "taxi_raw", "taxi_projected", "taxi_zoned", "taxi_cleaned", "ridehail_raw",
        "ridehail_licensee", "ridehail_zoned", "ridehail_cleaned", "unified", "scoped",
    }
    raw = spark.read.parquet(f"{sf0001}/taxi_trips.parquet")
    assert stages["taxi_raw"] == [(i, c, t) for i, (c, t) in enumerate(raw.dtypes, 1)]
    assert all([p for p, _, _ in cols] == list(range(1, len(cols) + 1)) for cols in stages.values())


def test_trip_preview_shows_twenty_scoped_trips(spark, sf0001):
    preview, scoped = J.trip_preview(spark, sf0001), J.scope_manhattan_trips(spark, sf0001)
    assert preview.schema.names == scoped.schema.names
    assert preview.count() == 20
    assert preview.exceptAll(scoped).isEmpty()


def test_sorted_results_come_in_order(spark):
    rows = [("b", "x", "uber"), (None, "z", "taxi"), ("a", "y", "uber"), ("a", "y", "taxi"), ("a", "x", "uber")]
    df = spark.createDataFrame(rows, "PURegion string, PUZone string, provider string").repartition(3)
    top = audit.sorted_preview(df, ["PURegion", "PUZone", "provider"], 4).collect()
    assert [tuple(r) for r in top] == [(None, "z", "taxi"), ("a", "x", "uber"), ("a", "y", "taxi"), ("a", "y", "uber")]
    assert [r["provider"] for r in audit.zone_drilldown(df, "y").collect()] == ["taxi", "uber"]
