import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from labelgrove import build_session
from labelgrove.plans import limits
from labelgrove.plans.lineage import local_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Data directory with sites, codes and saved models, but empty incremental tables."""
    tables = odd_tables.make_tables() | dict.fromkeys(odd_tables.INCREMENTAL_TABLES, [])
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def data_dir():
    """Sample data directory; set ``TEST_DATA_SET`` to use a different subdirectory of ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_DATA_SET", "sf0.001")
    )


@pytest.fixture(scope="session")
def table(spark):
    """Build a DataFrame from rows and a DDL schema."""
    return partial(local_table, spark)


@pytest.fixture(scope="session")
def tiny(table):
    rows = zip(range(1, 9), [*"aaabbcc", None], "slssllss", [1, 1, 1, 0, 0, 1, 0, 0])
    return table(rows, "row_id bigint, color string, size string, label int")


class Run(NamedTuple):
    result: pa.Table
    data_dir: str
    output_dir: Path


@pytest.fixture(scope="module")
def started_jobs(request, spark, tmp_path_factory):
    """Submit the job of each ``job``-marked test in the module, on the directory named by its ``tables`` parameter.

    Small jobs spend most of their time in query planning, so several run concurrently.
    """

    def run_job(job, data_dir, output_dir):
        options = (
            {"output_dir": str(output_dir)}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        return Run(job(spark, data_dir, **options).toArrow(), data_dir, output_dir)

    def submit(job, test):
        data_dir = request.getfixturevalue(test.callspec.params["tables"])
        return pool.submit(
            run_job, job, data_dir, tmp_path_factory.mktemp("job") / "output"
        )

    with ThreadPoolExecutor(4) as pool:
        module_tests = [
            test for test in request.session.items if test.module is request.module
        ]
        yield {
            test.nodeid: submit(*marker.args, test)
            for test in module_tests
            for marker in test.iter_markers("job")
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_jobs):
    return started_jobs[request.node.nodeid].result()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            key = getattr(key, "setting", key)
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    """Lower the size limits so that small tables exercise the large-table code paths."""
    configure(
        {
            limits.BROADCAST_BYTES: 64,
            limits.INLINE_ROWS: 2,
            limits.GROUP_ROWS: 2,
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
