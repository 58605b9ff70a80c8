import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import TINY_DIR, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Make the package importable on Python workers regardless of the working directory.
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    jvm_options = (
        f"-Xms2g -XX:+UseParallelGC -Dderby.stream.error.file={tmp_dir}/derby.log"
    )
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Input timestamps are timezone-naive. A zone with DST exposes accidental conversions.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic large-table plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), like=TINY_DIR, **EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return an input directory in which all tables except the model tables are empty."""
    tables = {name: table[:0] for name, table in EDGE_CASE_TABLES.items()}
    return write_tables(tmp_path_factory.mktemp("empty"), like=TINY_DIR, **tables)


@pytest.fixture(params=["supplied", "odd", "empty"])
def input_dir(request):
    if request.param == "supplied":
        return TINY_DIR
    return request.getfixturevalue(f"{request.param}_dir")
