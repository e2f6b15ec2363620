import os
import uuid
from typing import NamedTuple

import pyarrow as pa
import pytest

from chargeloom.operators.records import BLOCK_LINES_SETTING
from chargeloom.plans.rewriting import PART_ROWS_SETTING
from chargeloom.scaling.checkpoints import GROUP_LIMIT_SETTING
from chargeloom.session import build_session
from chargeloom.sources.database import SETTINGS_PREFIX, Database
from chargeloom.sources.file_systems import SPLIT_BYTES_SETTING
from chargeloom.sources.warehouse import Warehouse
from tests.awkward_tables import write_tables
from tests.support import settings

# Use low limits to run the large-table code paths on small tables, and a time zone far from UTC.
STRESS_SETTINGS = {
    BLOCK_LINES_SETTING: "3",
    GROUP_LIMIT_SETTING: "5",
    PART_ROWS_SETTING: "5",
    SPLIT_BYTES_SETTING: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

DATA_SETS = ("sample", "awkward", "strained", "empty")

# Job scheduling latency dominates queries on small tables, so run several concurrently.
CONCURRENT_QUERIES = 5

# Tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


class QueryResult(NamedTuple):
    """A query's output rows and the directory containing its input tables."""

    rows: pa.Table
    data_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.checkpoint.dir": f"{tmp_dir}/shared",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def strain(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture(params=DATA_SETS)
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def database(spark):
    """Create an embedded, in-memory database using Spark's bundled Derby."""
    url = f"jdbc:derby:memory:{uuid.uuid4()};create=true"
    with settings(spark, {f"{SETTINGS_PREFIX}.url": url}):
        yield Database.from_settings(spark)
