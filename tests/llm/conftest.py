"""The session of the other tests, with the package on the workers' path."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, `row` string, hash int"


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC").config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="llm-tests-")).getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def documents(spark):
    """Builds documents from texts; two more columns bear names the operators use too."""
    def build(*texts):
        rows = [(i, t, "en", "host", len(t or ""), "x", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)
    return build
