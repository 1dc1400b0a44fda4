import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import SCHEMAS, write_tables
from tieout.primitives.keyed import BROADCAST_BYTES, ROWS_PER_SALT_BUCKET
from tieout.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small inputs by disabling broadcasts and salting most keys."""
    settings = {
        BROADCAST_BYTES: "0",
        ROWS_PER_SALT_BUCKET: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(
        spark, {**settings, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


def _data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
