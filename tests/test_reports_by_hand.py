"""Edge-case tests for reports, charts and maps, with hand-calculated expected results.

The CO thresholds are 2, 9, 15 and 50. Numeric times are hour offsets from Monday, 1 January 2018.
"""

from pytest import approx

from tests.building import make_timestamp, make_wind_record, make_measurement, rows

NAN = float("nan")


def co(station, time, value, **fields):
    return make_measurement(station, time, co=float(value), **fields)


def test_valid_readings_keep_negatives_and_use_iso_week(query):
    invalid_records = [co(1, 0, value) for value in (-1, 50, NAN)]
    records = [co(-1, "2018-12-31 23:59", -2), co(1, None, 15), *invalid_records]
    assert rows(
        query("valid_readings_with_calendar", records).drop("item", "measured_at")
    ) == [
        (None, 2018, 1, 365, 23, -2, 0),
        (1, None, None, None, None, 15, 3),
    ]


def test_duplicate_wind_records_fan_out_extract_and_scatter_joins(query):
    records = [
        co(1, 0, 3),
        co(None, 0, 3),
        co(1, 1, 50),
        co(1, 2, 4),
        co(1, 3, 5),
        co(1, None, 6),
    ]
    wind = [
        *[make_wind_record(0, -1)] * 2,
        make_wind_record(1, 7),
        make_wind_record(2, None),
        make_wind_record(3, 9, period="h"),
    ]
    extract_df = query("export_wind_extract", records, wind=wind)
    assert rows(extract_df, "co", "average_wind_speed") == [
        (None, 7),
        *[(3, -1)] * 4,
        (4, None),
    ]
    assert rows(query("wind_scatter_points", records, wind=wind)) == [("CO", -1, 3, 4)]


def test_profile_counts_nan_and_reports_stats_before_and_after_masking(query):
    result = query(
        "profile_measurements", [co(1, 0, value) for value in (-1, NAN, 0, 25, 50)]
    )
    assert rows(result.filter("column_name LIKE 'co%'")) == [
        ("cleaned", "co", 4, 1, 25, 25, 0, 50),
        ("graded", "co", 2, 0, 12.5, approx(25 / 2**0.5), 0, 25),
        ("graded", "co_quality", 4, 0, 2.75, approx((43 / 12) ** 0.5), 0, 4),
    ]


def test_report_aggregates_by_exact_timestamp_and_groups_null_keys(query):
    records = [co(1, 0, 1), co(1, 0, 2), co(1, 0, 3), co(1, 0.5, 9)]
    records += [co(-1, None, 4), co(None, None, 4)]
    result = query("station_timestamp_report", records)
    assert rows(result, "measured_at", "station", "co_mean", "co_stddev") == [
        (None, None, 4, 0),
        (make_timestamp(0), 1, 2, 1),
        (make_timestamp(0.5), 1, 9, None),
    ]


def test_relocated_station_is_counted_once_and_mapped_per_location(query):
    readings = [(1.0, 1), (1.0, 1), (1.0, 10), (2.0, 1), (2.0, 50)]
    records = [
        co(1, 0, value, latitude=latitude, longitude=5.0)
        for latitude, value in readings
    ]
    assert rows(query("station_reading_counts", records)) == [("CO", 1, 4)]
    means_df = query("located_station_mean_report", records)
    assert rows(means_df, "latitude", "co_mean") == [(1, 4), (2, 1)]
    profile_df = query("station_level_profile", records)
    assert rows(profile_df) == [("CO", 1, [(0, 0.25), (0, 0.5), (2, 0.25)])]


def test_weekly_reports_align_years_and_include_units_in_labels(query):
    records = [
        co(1, 0, 1),
        co(1, "2018-12-31", 3),
        co(1, "2019-01-02", 7),
        co(1, "2020-01-01", 9),
    ]
    overlay_df = query("weekly_year_overlay", records).filter("item = 'CO'")
    assert rows(overlay_df) == [("CO", 1, "CO in ppm", None, 2, 7)]
    weekly_row = query(
        "labelled_weekly_means", [make_measurement(1, 0, pm10=10.0, pm2_5=2.5)]
    ).first()
    assert weekly_row.asDict() == {
        "Year": 2018,
        "Week": 1,
        **dict.fromkeys(["SO2 in ppm", "NO2 in ppm", "O3 in ppm", "CO in ppm"]),
        "PM10 in µg/m³": 10,
        "PM2.5 in µg/m³": 2.5,
    }


def test_ranking_returns_ten_worst_stations_with_at_least_100_readings(query):
    records = [co(station, 0, 1) for station in range(1, 13)] * 99
    records += [co(station, 0, 9 if station == 12 else 8) for station in range(1, 13)]
    result = query("worst_stations_per_year", records + [co(13, 0, 20)] * 99)
    expected = [(1, 12, 0.01), *((rank, rank - 1, 0) for rank in range(2, 11))]
    assert rows(result, "place", "station", "bad_share") == expected


def test_year_on_year_change_compares_same_month_of_previous_year(query):
    means_by_year = {2015: 0, 2016: 2, 2017: 3, 2019: 4}
    result = query(
        "year_on_year_change",
        [co(1, f"{year}-05-31", v) for year, v in means_by_year.items()],
    )
    assert rows(result, "year", "previous_mean", "ratio") == [
        (2015, None, None),
        (2016, 0, None),
        (2017, 2, 1.5),
        (2019, None, None),
    ]


def test_rollup_averages_readings_and_counts_distinct_stations(query):
    records = [co(1, -1, 3), co(1, 0, 1), co(-1, 0, 3), co(1, 744, 9), co(2, None, 5)]
    assert rows(query("calendar_rollup", records).drop("item")) == [
        ("all", None, None, 4, 1, 4, 9, 0.25),
        ("month", 2017, 12, 1, 1, 3, 3, 0),
        ("month", 2018, 1, 2, 1, 2, 3, 0),
        ("month", 2018, 2, 1, 1, 9, 9, 1),
        ("year", 2017, None, 1, 1, 3, 3, 0),
        ("year", 2018, None, 3, 1, 13 / 3, 9, 1 / 3),
    ]


def test_weekend_covers_saturday_through_end_of_sunday(query):
    result = query(
        "weekday_weekend_cycle", [co(1, 119, 1), co(1, 120, 2), co(None, 167.9, 3)]
    )
    assert rows(result.drop("item")) == [(0, 0, None, 1, 2), (23, 1, 1, 1, 3)]


def test_point_on_shared_boundary_is_assigned_to_lowest_district_id(query):
    def make_square(min_longitude):
        return [
            (min_longitude + x, float(y))
            for x, y in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
        ]

    records = [
        co(i, 0, i, latitude=0.5, longitude=x)
        for i, x in enumerate([1.0, 0.0, 2.1, -1.0])
    ]
    districts = [(8, "west", make_square(0.0)), (3, "east", make_square(1.0))]
    result = query("district_means", records, districts=districts)
    assert rows(result.drop("item")) == [
        (None, None, 2, 2, 2.5),
        (3, "east", 1, 1, 0),
        (8, "west", 1, 1, 1),
    ]


def test_grid_uses_inverse_square_distance_weighting_within_10_km(query):
    records = [
        co(1, 0, 1, latitude=0.0, longitude=0.0),
        co(2, 0, 6, latitude=0.0, longitude=0.06),
    ]
    equator_df = query("interpolated_mean_grid", records).filter("grid_row = 0")
    cells = {
        grid_col: values
        for grid_col, *values in rows(equator_df, "grid_col", "stations", "estimate")
    }
    assert list(cells) == list(range(-4, 8))
    assert [cells[-2], cells[1], cells[2]] == [
        [1, approx(1)],
        [2, approx(2)],
        [2, approx(5)],
    ]


def test_wind_asof_join_has_inclusive_three_hour_tolerance(query):
    wind = [
        make_wind_record(0, 10),
        make_wind_record(0, -1),
        make_wind_record(1, None),
        make_wind_record(2, 99, period="D"),
    ]
    result = query(
        "attach_latest_wind",
        [make_measurement(1, t) for t in (None, -0.1, 0, 3, 3.1)],
        wind=wind,
    )
    speeds = [speed for _, speed in rows(result, "measured_at", "wind_speed")]
    assert speeds == [None, None, 4.5, 4.5, None]


def test_pollution_rose_handles_calm_wind_and_north_wraparound(query):
    observations = [(0, 999), (5, 360), (5, 22), (5, 23), (5, 999), (-1, 90)]
    wind = [
        make_wind_record(hour, *observation)
        for hour, observation in enumerate(observations)
    ]
    result = query(
        "pollution_rose", [co(1, hour, 7 + hour) for hour in range(6)], wind=wind
    )
    assert rows(result.drop("item", "station")) == [
        ("N", 2, 8.5, 0.5),
        ("NE", 1, 10, 1),
        ("calm", 1, 7, 0),
    ]


def test_masks_nan_and_values_at_highest_threshold(query):
    records = [co(1, None, value) for value in (-1, 10, 50, NAN)] + [co(2, 0, NAN)]
    result = query("masking_effect", records)
    assert rows(result) == [("CO", 1, 3, 2, 30, 10), ("CO", 2, 1, 1, None, None)]


def test_regrading_uses_first_valid_definition_and_skips_nan_threshold(query):
    # The malformed lines are synthetic test data.
    texts = [
        "4,CO,ppm,9,9,9,9",
        "4,CO,ppm,x,1,1,1",
        "4,CO,ppm,NaN,2,3,4",
        "4,CO,ppm,9,9,9,9",
    ]
    lines = [
        ("proposed.csv", line_number, text) for line_number, text in enumerate(texts, 1)
    ]
    records = [co(1, 0, 1, o3=0.0), co(1, 0, 2), co(1, 0, 4), co(1, 0, 4)]
    assert rows(
        query("regrade_under_proposed_bounds", records, threshold_lines=lines)
    ) == [
        ("CO", 0, 1, 1, 0.25),
        ("CO", 1, 2, 1, 0.25),
        ("CO", 1, 4, 2, 0.5),
        ("O3", 0, None, 1, 1),
    ]


def test_coverage_adjustment_lowers_mean_of_station_active_only_on_polluted_day(query):
    result = query(
        "coverage_adjusted_means", [co(1, 0, 1), co(1, 24, 9), co(2, 24, 10)]
    )
    assert rows(result.drop("item")) == [
        (1, 2, 5, approx(5)),
        (2, 1, 10, approx(6, abs=1e-4)),
    ]


def test_regional_background_is_hourly_lower_quartile(query):
    records = [
        co(station, 0, value) for station, value in enumerate([1, 9, 10, 12, 14])
    ]
    records += [
        co(station, 1, value) for station, value in enumerate([3, 9, 10, 12])
    ] + [co(0, 1.5, 50)]
    assert rows(
        query("regional_and_local_pollution", records).drop("item", "year")
    ) == [
        (0, 2, 2, 0, 0, 0),
        (1, 2, 6, 3, 2, 1),
        (2, 2, 6, 4, 2, 1),
        (3, 2, 6, 6, 2, 1),
        (4, 1, 9, 5, 1, 1),
    ]
