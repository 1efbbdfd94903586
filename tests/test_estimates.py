"""Tests comparing percentiles, sketches and samples with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.operators.percentiles import exact_percentiles
from airtally.operators.sampling import stratified_sample, sample_wind_scatter
from airtally.operators.sketches import approx_station_hours
from airtally.plans import figures, yearbook
from airtally.plans.inputs import read_graded
from airtally.plans.inputs_sql import GRADED
from airtally.sources.tables import read_table
from tests.building import make_df, rows
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(statement, data_dir):
    return run_sql(f"WITH {GRADED} {statement}", data_dir).to_pandas()


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.lists(st.floats(allow_nan=False), min_size=1, max_size=30), min_size=15)
)
def test_exact_percentiles_match_nearest_rank_for_arbitrary_doubles(spark, groups):
    percentiles = (1, 50, 98, 100)
    values = [(key, value) for key, group in enumerate(groups) for value in group]
    result_df = exact_percentiles(
        make_df(spark, "key int, value double", values), ["key"], percentiles
    )
    assert rows(result_df) == [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles),
        )
        for key, group in enumerate(groups)
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings_pdf = run_reference_sql(
        "SELECT item, year(day) AS year, value FROM valid", data_dir
    )
    groups = {
        key: np.sort(group.value)
        for key, group in readings_pdf.groupby(["item", "year"])
    }
    estimates = rows(yearbook.approx_reading_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(groups)
    for item, year, percentile, count, estimate in estimates:
        ranks = np.flatnonzero(groups[item, year] == estimate) + 1
        assert count == len(groups[item, year])
        assert np.abs(ranks - percentile / 100 * count).min() <= 0.001 * count + 1


def test_approx_station_hours_are_within_tolerance(spark, data_dir):
    exact_pdf = run_reference_sql(
        """SELECT item, month, count(DISTINCT (station, hour_start)) AS monitored,
                  count(DISTINCT (station, hour_start)) FILTER (value >= normal) AS bad
           FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM series)
           GROUP BY item, ROLLUP (month)""",
        data_dir,
    )
    estimates_pdf = (
        yearbook.approx_bad_station_hours(spark, data_dir).toArrow().to_pandas()
    )
    joined_pdf = exact_pdf.merge(estimates_pdf, on=["item", "month"], how="outer")
    count_pairs = [
        (joined_pdf.monitored, joined_pdf.station_hours),
        (joined_pdf.bad, joined_pdf.bad_station_hours),
    ]
    for exact, estimate in count_pairs:
        assert (abs(estimate - exact) <= np.maximum(0.05 * exact, 2)).all()
        assert (estimate[exact == 0] == 0).all()


def test_approx_station_hours_are_unaffected_by_duplicates_and_row_order(
    spark, small_dir
):
    # Put all records in one month so its sketches move from exact mode to estimation mode.
    single_month_df = read_graded(spark, small_dir).selectExpr(
        "xxhash64(station, measured_at) AS station",
        "TIMESTAMP_NTZ '2018-01-01' AS measured_at",
        "* EXCEPT (station, measured_at)",
    )
    duplicated_df = single_month_df.union(single_month_df).repartition(5)
    assert_same_rows(
        approx_station_hours(duplicated_df),
        approx_station_hours(single_month_df.coalesce(1)),
    )


def test_wind_scatter_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    population_pdf = run_reference_sql(
        """SELECT item, average_wind_speed AS wind_speed, station, measured_at, value
           FROM valid JOIN hourly_wind USING (measured_at) WHERE wind_speed IS NOT NULL""",
        data_dir,
    )
    sample_table = figures.sample_wind_scatter(spark, data_dir).toArrow()
    sample_pdf = sample_table.to_pandas()

    def to_multiset(pdf):
        return Counter(pdf[population_pdf.columns].fillna(-1).itertuples(index=False))

    assert to_multiset(sample_pdf) <= to_multiset(population_pdf)
    samples_by_stratum = sample_pdf.groupby(["item", "wind_speed"])
    within_tolerance = []
    for key, stratum in population_pdf.groupby(["item", "wind_speed"]):
        stratum_sample = samples_by_stratum.get_group(key)
        assert sorted(stratum_sample.draw_no) == list(
            range(1, min(len(stratum), 200) + 1)
        )
        assert set(stratum_sample.stratum_pairs) == {len(stratum)}
        if len(stratum) > 200:
            standard_error = stratum.value.std() * math.sqrt(1 / 200 - 1 / len(stratum))
            within_tolerance.append(
                abs(stratum_sample.value.mean() - stratum.value.mean())
                <= 3 * standard_error
            )
    assert np.mean(within_tolerance) > 0.97

    repartitioned_df = read_graded(spark, data_dir).repartition(7)
    assert_same_rows(
        sample_wind_scatter(repartitioned_df, read_table(spark, data_dir, "wind")),
        sample_table,
    )


@pytest.fixture
def crowded_strata(spark):
    """Return rows and population sizes for 200 strata, each with one row of weight 100 and 300 of weight 1."""
    weighted_df = spark.range(200 * 301).selectExpr(
        "id DIV 301 AS stratum",
        "id % 301 AS row",
        "IF(row = 0, 100, 1) AS copies",
        "id AS fingerprint",
    )
    return weighted_df, spark.range(200).selectExpr(
        "id AS stratum", "400 AS population"
    )


def test_sampled_duplicate_counts_follow_hypergeometric_distribution(crowded_strata):
    counts = rows(
        stratified_sample(*crowded_strata, 40)
        .where("row = 0")
        .groupBy("stratum")
        .count(),
        "count",
    )
    hypergeometric_variance = 40 * 0.25 * 0.75 * 360 / 399
    assert abs(np.mean(counts) - 10) < 0.6
    assert 0.7 < np.var(counts) / hypergeometric_variance < 1.3


def test_insufficient_oversampling_margin_does_not_change_sample(crowded_strata):
    assert_same_rows(
        stratified_sample(*crowded_strata, 40, margin=0.5),
        stratified_sample(*crowded_strata, 40, margin=3),
    )
