"""The session helper fills in recommended settings without overriding the cluster's."""

from __future__ import annotations

from tripmart.session import RECOMMENDED_CONF, build_session


def test_build_session_keeps_existing_settings(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    spark.conf.unset("spark.sql.adaptive.skewJoin.enabled")
    s = build_session()
    assert s is spark
    assert s.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
    assert s.conf.get("spark.sql.adaptive.skewJoin.enabled") == RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"]
    s.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", RECOMMENDED_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"])


def test_extra_settings_override(spark):
    s = build_session(extra={"spark.sql.files.maxPartitionBytes": "32m"})
    assert s.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    s.conf.set("spark.sql.files.maxPartitionBytes", RECOMMENDED_CONF["spark.sql.files.maxPartitionBytes"])
