"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from airtally.plans.catalog import QUERIES
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def running(request, spark, awkward_dir):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, awkward_dir).toArrow()

    selected_tests = [
        test for test in request.session.items if "running" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(running, awkward_dir, name):
    expected = run_sql(STATEMENTS[name], awkward_dir)
    assert len(expected) > 0
    assert_same_rows(running[name].result(), expected)


def test_only_approximate_and_model_queries_lack_reference_sql():
    assert QUERIES.keys() - STATEMENTS.keys() == {
        "approx_bad_station_hours",
        "approx_reading_quantiles",
        "classify_faulty_readings",
        "cluster_station_cycles",
        "forecast_pm2_5",
        "impute_pm2_5",
        "pollutant_components",
        "sample_wind_scatter",
        "source_apportionment",
        "wind_normalised_trend",
    }
