"""Test the models against NumPy references, held-out data and synthetic data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from airtally.items import columns
from airtally.models import apportionment, estimation
from airtally.models.baseline import clipped_baseline
from airtally.models.convergence import ConvergenceWarning
from airtally.models.faults import score_faults
from airtally.models.principal import principal_components
from airtally.models.site_types import cluster_profiles, daily_profiles
from airtally.models.trend import wind_normalised_trend
from airtally.operators.correlation import pollutant_correlations
from airtally.plans import studies
from airtally.plans.air_sql import HOURLY
from airtally.plans.inputs import read_graded
from airtally.plans.inputs_sql import GRADED
from airtally.sources.tables import READINGS_SCHEMA, read_table
from tests.building import make_wind_record, make_df, make_measurement, rows
from tests.comparing import assert_same_rows, run_sql


def run_reference_sql(statement, data_dir):
    return run_sql(f"WITH {GRADED}, {HOURLY} {statement}", data_dir)


def test_clipping_keeps_boundary_values_and_respects_iteration_limit(graded):
    series = {
        1: [0.6, 0.8, *[0.7] * 17],
        2: [40.0, 4.0, *[1.0] * 20],
        3: [0.1] * 3,
        4: [2.0],
    }
    df = graded(
        [
            make_measurement(station, None, co=value)
            for station, values in series.items()
            for value in values
        ]
    )
    assert rows(clipped_baseline(df).drop("item")) == [
        (1, 0, 19, 0, approx(0.7), approx(0.1 / 3)),
        (2, 2, 20, 2, 1, 0),
        (3, 0, 3, 0, 0.1, 0),
        (4, 0, 1, 0, 2, None),
    ]
    single_pass_df = clipped_baseline(df, passes=1).where("station = 2")
    assert rows(single_pass_df, "rounds", "kept") == [(1, 21)]


@pytest.mark.parametrize(("copies", "step"), [(20_000_000, 0.1), (2_000_000, 0.001)])
def test_correlation_is_numerically_stable_with_large_mean_and_small_variance(
    spark, copies, step
):
    df = spark.range(copies + 2, numPartitions=4).selectExpr(
        *(
            f"40.1D + {i} + {step}D * IF(id < 2, id + 1, 0) AS {c}"
            for i, c in enumerate(columns())
        )
    )
    assert rows(pollutant_correlations(df), "corr") == [(approx(1, abs=1e-9),)] * 15
    assert rows(principal_components(df), "eigenvalue")[5:] == [(approx(6),)]


def test_trends_match_least_squares(spark, awkward_dir):
    daily_pdf = run_reference_sql(
        """SELECT item, station, year(day) AS year, (day - DATE '2017-01-01') / 365.25 AS t, w,
                  avg(value) AS y
           FROM series JOIN (SELECT measured_at::DATE AS day, avg(average_wind_speed) AS w
                             FROM hourly_wind GROUP BY ALL) USING (day)
           WHERE w IS NOT NULL GROUP BY ALL""",
        awkward_dir,
    ).to_pandas()
    expected = []
    for key, group in daily_pdf.groupby(["item", "station"]):
        if len(group) >= 15 and group.year.nunique() > 1:
            angle = 2 * np.pi * group.t
            design_matrix = np.c_[
                group.t, group.w, np.sin(angle), np.cos(angle), np.ones(len(group))
            ]
            trend, wind_effect, *_ = np.linalg.lstsq(design_matrix, group.y)[0]
            expected.append((*key, len(group), approx(trend), approx(wind_effect)))
    assert expected
    assert rows(studies.wind_normalised_trend(spark, awkward_dir)) == expected


@pytest.mark.parametrize(
    "gain_per_day", [0, 1], ids=["constant wind", "wind in step with time"]
)
def test_trend_is_null_when_predictors_are_collinear(spark, graded, gain_per_day):
    days = range(0, 600, 30)
    readings_df = graded([make_measurement(1, 24 * day, co=day % 7) for day in days])
    wind_df = make_df(
        spark,
        "wind",
        [make_wind_record(24 * day, 3 + gain_per_day * day) for day in days],
    )
    assert rows(wind_normalised_trend(readings_df, wind_df)) == [
        ("CO", 1, 20, None, None)
    ]


def test_pca_diagonalises_correlation_matrix(spark, awkward_dir):
    readings_pdf = (
        run_reference_sql(f"SELECT {', '.join(columns())} FROM graded", awkward_dir)
        .to_pandas()
        .dropna()
    )
    result = np.array(rows(studies.pollutant_components(spark, awkward_dir)))
    component_ids = result[:, 0]
    eigenvalues = result[:, 1]
    variance_ratios = result[:, 2]
    eigenvectors = result[:, 3:]
    assert list(component_ids) == [1, 2, 3, 4, 5, 6]
    assert list(eigenvalues) == sorted(eigenvalues, reverse=True)
    assert variance_ratios == approx(eigenvalues / 6)
    assert eigenvectors @ eigenvectors.T == approx(np.eye(6), abs=1e-9)
    assert eigenvectors.T * eigenvalues @ eigenvectors == approx(
        readings_pdf.corr().to_numpy(), abs=1e-9
    )
    assert (eigenvectors.max(axis=1) == np.abs(eigenvectors).max(axis=1)).all()


def test_pca_is_empty_when_a_pollutant_has_zero_variance(graded):
    records = [
        make_measurement(1, hour, **{**dict.fromkeys(columns(), hour / 100), "co": 0.1})
        for hour in range(9)
    ]
    assert principal_components(graded(records)).isEmpty()


def test_station_clusters_explain_most_variance(spark, small_dir):
    profiles_df = daily_profiles(read_graded(spark, small_dir))
    result = studies.cluster_station_cycles(spark, small_dir)
    features = np.array([profile for _, profile in rows(profiles_df)])
    _, clusters, distances = np.array(rows(result)).T

    centroids = np.array(
        [features[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert features.mean(axis=1) == approx(1)
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    assert distances == approx(np.linalg.norm(features - centroids, axis=1))
    assert (distances**2).sum() < 0.5 * ((features - features.mean(axis=0)) ** 2).sum()
    assert_same_rows(cluster_profiles(profiles_df.repartition(5)), result)


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(graded):
    peak_hours = {5: 8, 6: 18, 7: 8}
    records = [
        make_measurement(station, hour, no2=0.05 if hour == peak_hour else 0.01)
        for station, peak_hour in peak_hours.items()
        for hour in range(24)
    ]
    result = cluster_profiles(
        daily_profiles(graded([*records, make_measurement(1, 0, no2=0.01)]))
    )
    assert rows(result) == [(5, 0, approx(0)), (6, 1, approx(0)), (7, 0, approx(0))]


CASES = {
    studies.forecast_pm2_5: """
        SELECT a.station, a.hour_start, a.value AS actual, b.value AS last_known
        FROM hourly a JOIN hourly b USING (item, station)
        WHERE item = 'PM2_5' AND a.hour_start = b.hour_start + INTERVAL 6 HOUR
          AND year(a.hour_start) >= 2019""",
    studies.impute_pm2_5: """
        SELECT station, hour_start, max(value) FILTER (item = 'PM2_5') AS actual
        FROM hourly GROUP BY ALL
        HAVING bool_or(item = 'PM10') AND (actual IS NULL OR year(hour_start) >= 2019)""",
    studies.classify_faulty_readings: """
        SELECT label_id, item, faulty
        FROM fault_labels SEMI JOIN reading USING (item, station, measured_at)
        WHERE faulty IS NOT NULL AND year(measured_at) >= 2019""",
}


@pytest.mark.parametrize("query", CASES)
def test_every_eligible_row_has_finite_prediction(spark, awkward_dir, query):
    result = query(spark, awkward_dir).toArrow()
    *input_cols, prediction_col = result.column_names
    assert_same_rows(
        result.select(input_cols), run_reference_sql(CASES[query], awkward_dir)
    )
    assert np.isfinite(result[prediction_col]).all()


def test_forecast_outperforms_persistence_baseline(spark, small_dir):
    pdf = studies.forecast_pm2_5(spark, small_dir).toArrow().to_pandas()
    errors = pdf[["predicted", "last_known"]].sub(pdf.actual, axis=0).to_numpy()
    model_rmse, persistence_rmse = np.sqrt((errors**2).mean(axis=0))
    assert model_rmse < 0.9 * persistence_rmse


def test_forecast_does_not_leak_future_data(spark, tiny_dir):
    readings_df = read_graded(spark, tiny_dir)
    wind_df = read_table(spark, tiny_dir, "wind")

    def forecast_first_hour(factor):
        def scale_future_values(df, *column_names):
            is_future = "measured_at >= TIMESTAMP_NTZ '2018-12-31 19:00'"
            scaled_cols = {
                name: F.expr(f"{name} * IF({is_future}, {factor}, 1)")
                for name in column_names
            }
            return df.withColumns(scaled_cols)

        forecast_df = estimation.forecast_pm2_5(
            scale_future_values(readings_df, *columns()),
            scale_future_values(wind_df, "average_wind_speed"),
            2019,
        )
        return forecast_df.where("hour_start = '2019-01-01'").drop("actual").toArrow()

    baseline = forecast_first_hour(1)
    assert len(baseline) > 0
    assert_same_rows(forecast_first_hour(3), baseline)


def test_forecast_falls_back_to_last_value_without_history_or_wind(spark, graded):
    readings_df = graded(
        [make_measurement(1, 9000, pm2_5=8.0), make_measurement(1, 9006.2, pm2_5=2.0)]
    )
    forecast_df = estimation.forecast_pm2_5(
        readings_df, make_df(spark, "wind", []), 2019
    )
    assert rows(forecast_df, "actual", "last_known", "predicted") == [(2, 8, approx(8))]


def test_imputation_outperforms_training_mean(spark, small_dir):
    pdf = studies.impute_pm2_5(spark, small_dir).toArrow().to_pandas()
    training_mean_sql = (
        "SELECT avg(value) FROM hourly WHERE item = 'PM2_5' AND year(hour_start) < 2019"
    )
    training_mean = run_reference_sql(training_mean_sql, small_dir)[0][0].as_py()
    assert pdf.predicted.between(0, 1000).all()
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.7 * (
        training_mean - pdf.actual
    ).abs().mean()


def test_imputation_does_not_leak_same_hour_pm2_5(spark, tiny_dir):
    readings_df = read_graded(spark, tiny_dir)
    perturbed_df = readings_df.withColumn(
        "pm2_5", F.expr("pm2_5 * IF(year(measured_at) >= 2019, 0.3, 1)")
    )
    before, after = (
        estimation.impute_pm2_5(df, 2019).toArrow()
        for df in (readings_df, perturbed_df)
    )
    assert len(before) > 0
    assert_same_rows(after.drop("actual"), before.drop("actual"))


def test_faulty_readings_score_higher_than_normal_readings(spark, small_dir):
    pdf = studies.classify_faulty_readings(spark, small_dir).toArrow().to_pandas()
    faulty_scores = pdf.fault_score[pdf.faulty]
    normal_scores = pdf.fault_score[~pdf.faulty]
    assert pdf.fault_score.between(0, 1).all()
    assert (
        np.greater.outer(faulty_scores.to_numpy(), normal_scores.to_numpy()).mean()
        > 0.9
    )


def test_holdout_year_labels_are_excluded_from_training(spark, graded):
    readings = [
        make_measurement(1, f"2019-05-0{day}", pm10=value)
        for day, value in ((1, 20.0), (2, 900.0))
    ]
    labels = [
        {**reading, "label_id": label_id, "item": "PM10", "faulty": label_id == 0}
        for label_id, reading in enumerate(readings)
    ]
    scored_df = score_faults(
        graded(readings), make_df(spark, "fault_labels", labels), 2019
    )
    assert rows(scored_df, "label_id", "fault_score") == [(0, 0), (1, 1)]


def test_source_contributions_sum_to_measured_means(spark, awkward_dir):
    contributions_df = studies.source_apportionment(spark, awkward_dir)
    totals_df = contributions_df.groupBy("item", "station", "hours").agg(
        F.expr("sum(contribution) AS mean"),
        F.expr("count_if(contribution >= 0) AS sources"),
    )
    means_sql = """SELECT item, station, count(*) AS hours, avg(greatest(value, 0)) AS mean,
                      4::BIGINT AS sources
               FROM hourly GROUP BY ALL"""
    assert_same_rows(totals_df, run_reference_sql(means_sql, awkward_dir))


def test_apportionment_recovers_synthetic_sources_and_upwind_sector(spark, graded):
    profiles = {
        "traffic": [0, 0.03, 0, 0.8, 4, 3],
        "industry": [0.01, 0.004, 0, 0, 5, 3],
        "dust": [0, 0, 0, 0, 40, 10],
        "photochemistry": [0, 0, 0.03, 0, 0, 2],
    }
    rng = np.random.default_rng(4)
    profile_matrix = np.array(list(profiles.values()))
    directions = rng.choice([0, 90, 180, 270], 800)
    strengths = rng.random((800, 4)) * (rng.random((800, 4)) < 0.6)
    strengths[:, 1] *= np.where(directions == 90, 3, 1)
    readings = [
        make_measurement(1, hour, **dict(zip(columns(), values)))
        for hour, values in enumerate(strengths @ profile_matrix)
    ]
    wind_df = make_df(
        spark,
        "wind",
        [make_wind_record(hour, 10, angle) for hour, angle in enumerate(directions)],
    )

    contributions_df = apportionment.apportion_sources(graded(readings), wind_df).where(
        "item = 'PM10'"
    )
    rows_by_source = {row.source: row for row in contributions_df.collect()}
    expected = strengths.mean(axis=0) * profile_matrix[:, 4]
    assert [rows_by_source[name].share for name in profiles] == approx(
        expected / expected.sum(), abs=0.05
    )
    assert rows_by_source["industry"].upwind_sector == "E"


def test_source_model_learns_profile_from_rows_with_missing_values(spark):
    common_profiles = np.array(
        [[0, 0.03, 0, 0.8, 4, 3], [0, 0, 0, 0, 40, 10], [0, 0, 0.03, 0, 0, 2]]
    )
    rng = np.random.default_rng(5)
    values = (rng.random((900, 3)) * (rng.random((900, 3)) < 0.6)) @ common_profiles
    # Simulate a smelter emitting 3,000 units of PM2.5 per unit of SO2 near a station with no ozone data.
    values[:300] += np.outer(rng.random(300), [0.01, 0, np.nan, 0, 0, 30])
    hourly_df = make_df(
        spark, READINGS_SCHEMA, np.where(np.isnan(values), None, values).tolist()
    ).coalesce(1)

    model = apportionment.fit_source_model(hourly_df)
    industry_profile = (
        model.profiles[model.sources.index("industry")] * model.item_means
    )
    assert industry_profile[5] / industry_profile[0] == approx(3_000, rel=0.05)
    with pytest.warns(ConvergenceWarning):
        apportionment.fit_source_model(hourly_df, max_passes=1)


def test_clustering_warns_when_not_converged(spark):
    records = enumerate(np.random.default_rng(0).random((30, 24)).tolist())
    profiles_df = make_df(spark, "station bigint, profile array<double>", records)
    with pytest.warns(ConvergenceWarning):
        cluster_profiles(profiles_df, max_passes=1)
