"""Test the CSV-to-report pipeline end to end on a dataset small enough to verify by hand."""

from datetime import date

import pytest
from pytest import approx

from airtally.items import columns
from airtally.operators import charts, grading, shares, summaries
from airtally.operators.cleaning import (
    filter_year,
    normalize_item_names,
    replace_sentinels_with_null,
)
from airtally.operators.correlation import wind_correlation
from airtally.operators.profiling import preview, profile
from airtally.operators.wind import join_wind
from airtally.scale import ScaleError, collect_scale
from airtally.sources.feeds import read_measurements, read_thresholds, read_wind
from tests.building import SCALE, make_df, rows
from tests.comparing import assert_same_rows
from tests.example_files import write_example


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    return write_example(tmp_path_factory.mktemp("example"))


@pytest.fixture(scope="module")
def delivered(spark, files):
    return make_df(
        spark, "measurements", read_measurements(spark, files["measurements"]).collect()
    )


@pytest.fixture(scope="module")
def example(delivered):
    return grading.grade_and_mask(delivered, SCALE)


@pytest.fixture(scope="module")
def wind(spark, files):
    return read_wind(spark, files["wind"])


def collect_column(df, col_name):
    return [row[col_name] for row in df.collect()]


def test_threshold_file_matches_standard_scale(spark, files):
    assert collect_scale(read_thresholds(spark, files["thresholds"])) == SCALE
    assert (
        collect_scale(normalize_item_names(read_thresholds(spark))).keys()
        == SCALE.keys()
    )


def test_missing_or_duplicate_thresholds_raise_scale_error(spark):
    thresholds_df = read_thresholds(spark)
    with pytest.raises(ScaleError, match="no bounds for CO"):
        collect_scale(thresholds_df.filter("item_name != 'CO'"))
    with pytest.raises(ScaleError, match="more than one"):
        collect_scale(thresholds_df.union(thresholds_df))
    with pytest.raises(ScaleError, match="lacks one"):
        collect_scale(thresholds_df.replace(9.0, None))


def test_address_parsing_strips_quotes_and_replaces_commas(example):
    assert collect_column(example, "address")[0] == "1; Main Street; North"


def test_reading_equal_to_threshold_gets_worse_level(example):
    assert collect_column(example, "pm10_quality") == [0, 1, None, 4, 1, 2, 3, 4]
    assert collect_column(example, "so2_quality") == [0, 1, None, 4, 1, 2, 3, 0]


def test_single_precision_readings_get_the_same_levels(delivered, example):
    float_df = delivered.selectExpr(*(f"float({name}) AS {name}" for name in columns()))
    level_cols = columns("quality")
    assert rows(grading.grade_and_mask(float_df, SCALE), *level_cols) == rows(
        example, *level_cols
    )


def test_masking_keeps_the_row_and_its_other_readings(example):
    assert collect_column(example, "pm10") == [10, 30, None, None, 50, 80, 150, None]
    assert collect_column(example, "pm2_5")[-1] == 20


def test_extreme_readings_include_unmasked_values(delivered):
    unmasked_df = grading.grade(replace_sentinels_with_null(delivered), SCALE)
    assert rows(grading.extreme_readings(unmasked_df, ["PM10"]), "value") == [
        (600,),
        (700,),
    ]


def test_unmasked_item_has_off_scale_level_share(delivered):
    partially_masked_df = grading.mask_outliers(
        grading.grade(replace_sentinels_with_null(delivered), SCALE), ["PM10"]
    )
    off_scale_df = shares.level_shares(partially_masked_df, ["CO", "PM10"]).filter(
        "level = 4"
    )
    assert rows(off_scale_df, "item", "station", "percentage") == [("CO", 101, 0.25)]


def test_sentinel_replacement_respects_column_subset(delivered):
    third_row = replace_sentinels_with_null(delivered, subset=["so2"]).collect()[2]
    assert (third_row.so2, third_row.no2) == (None, -1)


def test_calendar_year_basis_merges_first_and_last_weeks(example):
    assert rows(summaries.weekly_summary(example, items=["PM10"])) == [
        (2017, 52, 42.5, approx(29.860788)),
        (2018, 1, 150, None),
    ]


def test_iso_year_basis_separates_first_and_last_weeks(example):
    assert rows(summaries.weekly_mean(example, "iso", items=["PM10"])) == [
        (2016, 52, date(2016, 12, 26), 40),
        (2017, 52, date(2017, 12, 25), 50),
        (2019, 1, date(2018, 12, 31), 150),
    ]


@pytest.mark.parametrize(
    ("mean", "stddev", "keys", "expected"),
    [
        (summaries.weekly_mean, summaries.weekly_stddev, (2017, 52), (42.5, 29.860788)),
        (summaries.daily_mean, summaries.daily_stddev, (2017, 1), (40, 36.055513)),
        (
            summaries.hourly_mean,
            summaries.hourly_stddev,
            (2017, 0),
            (46.666667, 35.118846),
        ),
        (
            summaries.station_hourly_mean,
            summaries.station_hourly_stddev,
            (2017, 0, 101),
            (30, 28.284271),
        ),
        (
            summaries.station_period_mean,
            summaries.station_period_stddev,
            (2017, 52, 101),
            (30, 20),
        ),
    ],
)
def test_first_group_of_each_summary(example, mean, stddev, keys, expected):
    for summary_fn, value in zip((mean, stddev), expected):
        assert rows(summary_fn(example, items=["PM10"]))[0] == (*keys, approx(value))


def test_unknown_options_raise_value_error(example, wind):
    with pytest.raises(ValueError, match="year_basis"):
        summaries.weekly_mean(example, "fiscal")
    with pytest.raises(ValueError, match="grain"):
        summaries.station_period_mean(example, "month")
    with pytest.raises(ValueError, match="nulls"):
        wind_correlation(example, wind, "drop")


def test_station_without_valid_readings_has_null_mean(example):
    assert rows(summaries.station_mean(example, ["PM10"])) == [
        (101, 30),
        (102, 115),
        (103, None),
    ]


def test_year_filter(example):
    assert [filter_year(example, year).count() for year in (2016, 2017, 2018)] == [
        0,
        7,
        1,
    ]


def test_level_shares(example):
    assert rows(
        shares.level_shares(example, ["PM10"]), "station", "level", "percentage"
    ) == [
        (101, 0, 1 / 3),
        (101, 1, 2 / 3),
        (102, 2, 1 / 2),
        (102, 3, 1 / 2),
    ]


def test_joined_station_totals_match_summed_level_counts(example):
    counts_df = shares.count_readings_by_level(example)
    joined_df = shares.attach_station_totals(
        counts_df, shares.count_readings_by_station(example)
    )
    assert_same_rows(joined_df, shares.attach_station_totals(counts_df))


def test_wedges_span_360_degrees_in_station_order(example):
    wedges_df = shares.sort_by_station(
        charts.share_wedges(shares.level_shares(example, ["PM10"]))
    )
    assert collect_column(wedges_df, "start_deg") == approx([0, 120, 0, 180])
    assert collect_column(wedges_df, "end_deg") == approx([120, 360, 180, 360])
    assert (
        collect_column(charts.with_point(wedges_df), "point")[0]
        == "POINT (127.000000 37.500000)"
    )


def test_colours_are_interpolated_within_level(spark):
    expected = {
        None: (None, None, None),
        -15: (0, -0.4, 1.5),
        0: (0, 0, 1),
        15: (0, 0.4, 0.5),
        30: (0, 0.8, 0),
        115: (1, 0.4, 0),
        150: (1, 0, 0),
        599: (1, 0, 0),
        600: (None, None, None),
    }
    means_df = make_df(spark, "pm10_mean double", [(mean,) for mean in expected])
    colours_df = charts.level_colour(means_df, {"PM10": SCALE["PM10"]})
    assert rows(colours_df, "mean", "red", "green", "blue") == [
        approx((mean, *colour), abs=1e-12) for mean, colour in expected.items()
    ]


def test_labels_are_matched_by_column_name_not_position(example):
    labels = {"pm2_5_mean": SCALE["PM2_5"].label, "pm10_mean": SCALE["PM10"].label}
    labelled_df = charts.label_columns(
        summaries.station_mean(example.filter("station = 102")), labels
    )
    assert labelled_df.first().asDict() == {"PM2.5 in µg/m³": 55, "PM10 in µg/m³": 115}


def test_only_hourly_wind_is_joined(example, wind):
    assert join_wind(example, wind).count() == 7


@pytest.mark.parametrize(
    ("nulls", "pairs", "corr"), [("zero", 7, -0.132022), ("pairwise", 4, 0.103198)]
)
def test_wind_correlation(example, wind, nulls, pairs, corr):
    result_df = wind_correlation(example, wind, nulls, ["PM10"])
    assert rows(result_df) == [("PM10", pairs, approx(corr, abs=1e-6))]


def test_treating_nulls_as_zero_matches_stat_corr(example, wind):
    expected = join_wind(example, wind).stat.corr("average_wind_speed", "no2")
    assert wind_correlation(example, wind, items=["NO2"]).first().corr == approx(
        expected
    )


def test_profile_of_an_empty_table_lists_its_columns(example):
    profile_df = profile(example.select(columns()).filter("false"))
    assert rows(profile_df, "non_null", "mean") == [(0, None)] * 6


def test_ordered_preview_puts_nulls_last(example):
    assert collect_column(preview(example, 2, ["pm10"]), "pm10") == [10, 30]
    assert preview(example).count() == 5
