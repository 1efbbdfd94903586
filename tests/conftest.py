import os

import pytest

from airtally.operators.grading import grade_and_mask
from airtally.plans.catalog import QUERIES
from airtally.session import build_session
from airtally.sources import folders
from tests import awkward_network
from tests.building import SCALE, make_df, write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST, which must never affect wall-clock results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward_network.write(tiny_dir, folder)
    return str(folder)


@pytest.fixture
def graded(spark):
    """Build a graded DataFrame from measurement records."""
    return lambda records: grade_and_mask(
        make_df(spark, "measurements", records), SCALE
    )


@pytest.fixture
def query(spark, tmp_path_factory):
    """Run a catalog query on the given measurements and extra tables, with default thresholds."""

    def run_query(name, measurements, **tables):
        folder = tmp_path_factory.mktemp("data")
        return QUERIES[name](
            spark, write_data_folder(folder, measurements=measurements, **tables)
        )

    return run_query


@pytest.fixture
def stop_before(monkeypatch):
    """Interrupt a job once, just before it publishes to a path containing the given substring."""

    def inject_failure(path_substring):
        original_publish = folders.publish

        def publish_or_interrupt(spark, staged, target):
            if path_substring in target:
                monkeypatch.setattr(folders, "publish", original_publish)
                raise InterruptedError(f"stopped before {target}")
            original_publish(spark, staged, target)

        monkeypatch.setattr(folders, "publish", publish_or_interrupt)

    return inject_failure
