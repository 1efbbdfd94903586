"""Edge-case tests for time-series queries, with hand-calculated expected results.

The PM10 thresholds are 30, 80, 150 and 600. Numeric times are hour offsets from the start of 2018.
"""

from datetime import date

from pytest import approx

from tests.building import make_timestamp, make_measurement, rows

NAN = float("nan")


def dust(values_by_time, station=1):
    """Build PM10 records from a mapping of times to readings."""
    return [
        make_measurement(station, time, pm10=float(value))
        for time, value in values_by_time.items()
    ]


def test_interpolates_three_hour_gaps_but_not_four_hour_gaps(query):
    result = query("fill_short_gaps", dust({0: 5, 0.5: 15, 2: 600, 4: 50, 9: 0}))
    assert rows(result, "hour_start", "value", "filled") == [
        (make_timestamp(0), 10, False),
        (make_timestamp(1), 20, True),
        (make_timestamp(2), 30, True),
        (make_timestamp(3), 40, True),
        (make_timestamp(4), 50, False),
        (make_timestamp(9), 0, False),
    ]


def test_rolling_24h_window_includes_end_and_excludes_start(query):
    result = query(
        "rolling_24h_particulates", dust({0: 10, 0.5: 40, 24: -1, 24.5: NAN}) * 2
    )
    assert rows(result, "measured_at", "pm10_readings", "pm10_mean") == [
        (make_timestamp(0), 2, 10),
        (make_timestamp(0.5), 4, 25),
        (make_timestamp(24), 2, 40),
        (make_timestamp(24.5), 0, None),
    ]


def test_ozone_window_requires_six_of_eight_hours_and_uses_date_of_last_hour(query):
    hourly_values = {
        -5: 0.07,
        -4: 0.01,
        -3: 0.01,
        -2: 0.01,
        -1: 0.01,
        2: 0.01,
        3: 0.04,
        5: 0.4,
    }
    result = query(
        "ozone_daily_peak_8h",
        [make_measurement(1, hour, o3=v) for hour, v in hourly_values.items()],
    )
    assert rows(result) == [(1, date(2018, 1, 1), 2, approx(0.02))]


def test_level_duration_ends_at_next_valid_reading_and_is_capped_at_one_hour(query):
    records = dust({0: 30, 0.25: 600, 0.5: 1, 5: 1}) + dust({0: 1})
    result = query("time_weighted_level_shares", records)
    assert rows(result, "level", "seconds", "share") == [(0, 7200, 0.8), (1, 1800, 0.2)]


def test_daily_level_breaks_ties_by_pollutant_order(query):
    records = [
        make_measurement(1, 0, pm10=80.0, co=9.0, so2=1.0, no2=0.0),
        *dust({24: 80, 25: 80}),
    ]
    assert rows(
        query("overall_daily_level", [*records, make_measurement(1, 26, co=9.0)])
    ) == [
        (1, date(2018, 1, 1), 2, "CO", 1, 3),
        (1, date(2018, 1, 2), 2, "PM10", 2, 2),
    ]


def test_exceedance_days_require_18_hours_and_use_inclusive_thresholds(query):
    days = [(18, 80), (18, 79.99), (18, 150), (17, 500)]
    hourly_values = {
        24 * day + hour: value
        for day, (n, value) in enumerate(days)
        for hour in range(n)
    }
    result = query("exceedance_days", dust({**hourly_values, 72.5: 500}))
    assert rows(result) == [("PM10", 1, 2018, 3, 2, 1)]


def test_episode_spans_year_boundary_but_ends_at_masked_hour(query):
    values_by_time = {-2: 80, -1: 1, -0.5: 90, 0: 90, 1: 600, 2: 200, 3: 200, 4: 79}
    result = query("pollution_episodes", dust(values_by_time))
    assert rows(result) == [
        ("PM10", 1, make_timestamp(-2), make_timestamp(0), 3, 90, make_timestamp(-0.5))
    ]


def test_level_transitions_require_consecutive_hours(query):
    result = query("level_transitions", dust({0: 1, 1: 1, 2: 1, 2.5: 30, 4: 80, 5: 1}))
    assert rows(result.drop("item")) == [(0, 0, 1, 0.5), (0, 1, 1, 0.5), (2, 0, 1, 1)]


def test_returning_to_previous_location_starts_new_validity_interval(query):
    observations = [(0, 1, "b"), (900, 1, "a"), (900, 2, None), (901, -1, "x")]
    observations += [(902, 2, None), (903, 1, "c")]
    records = [
        make_measurement(
            1, time, latitude=float(latitude), longitude=5.0, address=address
        )
        for time, latitude, address in observations
    ]
    assert rows(query("station_location_history", records)) == [
        (1, make_timestamp(0), make_timestamp(902), 1, 5, "a", 2),
        (1, make_timestamp(902), make_timestamp(903), 2, 5, None, 1),
        (1, make_timestamp(903), None, 1, 5, "c", 1),
    ]


def test_completeness_assigns_each_reading_to_one_category(query):
    records = dust({0: -1, 1: NAN, 2: 600, 3: -2, 3.5: 0, 743: 599})
    result = query("station_monthly_completeness", records).filter(
        "item IN ('CO', 'PM10')"
    )
    assert rows(result.drop("station", "month")) == [
        ("CO", 6, 6, 0, 0, 0, 0),
        ("PM10", 6, 1, 2, 1, 2, 2 / 744),
    ]


def test_reporting_gap_must_exceed_one_hour(query):
    late_timestamp = make_timestamp("2018-01-01 02:00:01")
    result = query(
        "reporting_gaps",
        [make_measurement(1, time) for time in (-9_000, 0, 0, 1, late_timestamp)],
    )
    assert rows(result) == [
        (1, make_timestamp(-9_000), make_timestamp(0), 32_400_000),
        (1, make_timestamp(1), late_timestamp, 3_601),
    ]


def test_stuck_sensor_is_flagged_after_eight_consecutive_hours(query):
    station_hours = {1: range(-4, 5), 2: range(8), 3: [*range(5), *range(6, 12)]}
    records = [
        make_measurement(station, hour, pm10=7.0)
        for station in station_hours
        for hour in station_hours[station]
    ]
    result = query("stuck_sensor_runs", records + dust({0: 6}))
    assert rows(result) == [("PM10", 1, make_timestamp(-4), make_timestamp(4), 9, 7)]


def test_stuck_runs_merge_short_segments_across_midnight_and_ignore_invalid_records(
    query,
):
    hour_ranges = {
        1: (-1, 7),
        2: (-8, 0),
        3: (-2, 25),
        4: (3, 11),
        5: (3, 10),
        6: (-3, 4),
    }
    records = [
        make_measurement(station, hour, pm10=7.0)
        for station, (start_hour, end_hour) in {
            **hour_ranges,
            None: (0, 9),
            -1: (0, 9),
        }.items()
        for hour in range(start_hour, end_hour + 1)
    ]
    invalid_records = [
        make_measurement(1, None, pm10=7.0),
        *(make_measurement(1, -0.5, pm10=value) for value in (None, NAN, -1.0)),
    ]
    assert rows(
        query("stuck_sensor_runs", (records + invalid_records) * 2).drop(
            "item", "value"
        )
    ) == [
        (1, make_timestamp(-1), make_timestamp(7), 9),
        (2, make_timestamp(-8), make_timestamp(0), 9),
        (3, make_timestamp(-2), make_timestamp(25), 28),
        (4, make_timestamp(3), make_timestamp(11), 9),
    ]
    assert rows(query("stuck_sensor_runs", [])) == []


def test_spike_must_reach_lowest_threshold_and_exceed_four_times_both_neighbours(query):
    hourly_values = {-2: 99, -1: 7, 0: 30, 1: 1, 2: 29, 3: 1, 4: 40, 5: 10, 6: 99, 8: 1}
    assert rows(query("isolated_spikes", dust(hourly_values))) == [
        ("PM10", 1, make_timestamp(0), 30, 7, 1)
    ]


def test_detects_miscalibrated_day_against_network_and_station_baselines(query):
    hours = [24 * day + hour for day in range(3) for hour in range(6)]
    records = [
        make_measurement(
            station, hour, pm10=512.0 if station == 0 and hour < 24 else 1.0
        )
        for station in range(3)
        for hour in hours
    ]
    result = query("miscalibrated_days", records).filter("ratio > 1")
    assert rows(result) == [
        ("PM10", 0, date(2018, 1, 1), approx(512), approx(32), approx(16))
    ]


def test_delivery_deadlines_are_inclusive(query):
    result = query(
        "delivery_delays",
        [
            make_measurement(1, 0, received_at=make_timestamp(hour))
            for hour in (-1, 1, 72, 73)
        ],
    )
    assert rows(result) == [(1, date(2018, 1, 1), 4, 1, 0.5, 0.5, 0.75, 73)]
