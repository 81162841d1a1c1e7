import os
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from gridposition.session import create_local_session
from tests.support.odd_landing import write_edge_case_landing
from tests.support.settings import CLUSTER_LIKE_CONF, session_settings

# Pickle by value so that fake transports defined in tests are available on the Python workers.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    cores = min(os.cpu_count(), 8)
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": f"local[{cores},2]",
        # Santiago skips midnight on 2024-09-08 (DST), exposing any use of the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.driver.memory": "4g",
        # The optimising JIT compiler costs more time than it saves on hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_local_session(cores, settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force cluster-like query plans: shuffle joins and groups spread over many partitions."""
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small landing directory of edge-case rows and return its path."""
    return write_edge_case_landing(tmp_path_factory.mktemp("odd"))
