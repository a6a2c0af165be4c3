"""Session settings these jobs are designed for.

The jobs take any SparkSession. `build_session` starts one with the
settings they assume on a cluster: adaptive execution with skew handling and
partition coalescing, the RocksDB state store for streaming state, and
Arrow for the few pandas conversions. The shared checkpoint folder is
cluster configuration and is left as the cluster sets it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tripmart", master: str | None = None, extra: Mapping[str, str] | None = None) -> SparkSession:
    """A SparkSession with the recommended settings; `extra` overrides them.

    Settings already given to the cluster (spark-defaults, submit options)
    are kept: only keys that are unset are filled in.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        if extra and key in extra:
            spark.conf.set(key, value)
        elif spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
            except AnalysisException:
                # Static settings (fixed when the application started) cannot change here.
                pass
    return spark
