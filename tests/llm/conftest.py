"""A local Spark session for operators on text and embeddings; tests build their own small tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark():
    from pyspark import SparkConf
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
    )
    # Tests run on one machine, so a private folder will do where no shared one is set.
    folder = SparkConf().get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="llm-tests-")
    builder = builder.config("spark.checkpoint.dir", folder)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session
