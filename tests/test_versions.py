"""Stores whose parts are switched as a whole, and counts taken on the way."""

from __future__ import annotations

from tripmart.config import DEFAULT_STUDY
from tripmart.plans.counted import CountedStudy
from tripmart.sources.files import new_run_folder
from tripmart.sources.tables import TripTables
from tripmart.sources.versions import current, enter, history, publish, read_current


def test_readers_see_whole_versions(spark):
    store = new_run_folder(spark, "store")
    assert current(spark, store) == {} and read_current(spark, store) is None

    def write(folder):
        before = current(spark, store)
        spark.range(3).write.parquet(folder)
        assert current(spark, store) == before and folder not in before.values()

    first = publish(spark, store, "a", write)
    second = publish(spark, store, "a", write)
    publish(spark, store, "b", write)
    assert [v.folder for v in history(spark, store)][:2] == [first, second]
    assert current(spark, store)["a"] == second and read_current(spark, store).count() == 6
    enter(spark, store, {"a": None, "b": first})
    assert current(spark, store) == {"b": first}


def test_counting_copes_with_empty_dimensions(spark, sf0001):
    t = TripTables.load(spark, sf0001)
    study = CountedStudy(TripTables(t.taxi, t.ridehail, t.zone_lookup.limit(0), t.zone_shapes.limit(0)), DEFAULT_STUDY)
    assert study.scoped.count() == 0
    assert study.stage_counts()["scoped"] in (0, None)
