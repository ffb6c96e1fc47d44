"""Edge-case tests for queries, using small synthetic inputs and hand-calculated expected results."""

from skyledger.cities.editions import build_city_scd2
from skyledger.monitoring import queries as monitoring
from skyledger.monitoring.coverage import coverage_by_name, poll_gaps
from skyledger.quality.conflicts import conflicting_measures
from skyledger.reports import queries as reports
from skyledger.schemas import CITIES
from skyledger.session import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.rows import (
    START_TIME,
    time_at,
    city_row,
    reading,
    response,
    table,
    write_snapshot,
)


def test_expected_polls_start_at_next_full_hour_and_overlaps_count_once(spark):
    # Polls for Ash are expected at hours 1, 2, 3, 5 and 6; it has readings in hours 0 and 2.
    entries = [
        (1, "Ash", time_at(microseconds=1), time_at(hours=3)),
        (2, "Ash", time_at(hours=2), time_at(hours=4)),
    ]
    entries += [(3, "Ash", time_at(hours=5), None), (4, "Elm", time_at(hours=7), None)]
    readings = [
        reading(1, "Ash", START_TIME),
        reading(2, "Ash", time_at(hours=3, seconds=-1)),
        reading(3, "ash", time_at(hours=1)),
    ]
    inputs = (
        table(spark, "poll_list", entries),
        table(spark, "raw_weather", readings),
        time_at(hours=7),
    )
    gaps = [
        ("Ash", time_at(hours=start), time_at(hours=end), end - start)
        for start, end in [(1, 2), (3, 4), (5, 7)]
    ]
    assert_same_rows(poll_gaps(*inputs), gaps)
    assert_same_rows(
        coverage_by_name(*inputs), [("Ash", 5, 1, 1, 0.2), ("ash", 0, 0, 1, None)]
    )


def test_null_conflicts_with_value_but_equal_numeric_string_does_not(spark):
    readings = [
        reading(2, "Ash", START_TIME, temperature=5, humidity=40, pressure=1000),
        reading(1, "Ash", START_TIME, temperature=7, pressure="1000"),
        reading(3, "Ash", None, temperature=1),
        reading(4, "Ash", None, temperature=2),
    ]
    expected = [
        ("Ash", START_TIME, "temperature", 2, 0, 7.0, 5.0, 7.0),
        ("Ash", START_TIME, "humidity", 2, 1, None, 40.0, 40.0),
    ]
    assert_same_rows(
        conflicting_measures(table(spark, "raw_weather", readings)), expected
    )


def test_scd2_opens_new_period_for_readded_city_and_ignores_rejected_editions(spark):
    ash = city_row(1, "Ash")
    elm = city_row(None, "Elm")
    records = [
        (1, *ash),
        (3, *ash),
        (4, *ash),
        (1, *elm),
        (1, *elm),
        (2, *elm),
        (4, *elm),
    ]
    valid_editions_df = create_small_dataframe(spark, [(1,), (3,), (4,)], "edition int")
    history_df = build_city_scd2(
        create_small_dataframe(spark, records, f"edition int, {CITIES}"),
        valid_editions_df,
    )
    assert_same_rows(history_df, [(*ash, 1, None), (*elm, 1, 3), (*elm, 4, None)])


def test_rollup_separates_null_country_from_grand_total_and_excludes_null_ids(
    spark, tmp_path
):
    # START_TIME is Friday, March 1.
    readings = [
        reading(1, "Ash", time_at(seconds=-1), temperature=2),
        reading(2, "Ash", START_TIME, temperature=6),
    ]
    readings += [
        reading(3, "Ash", time_at(days=1)),
        reading(4, "Elm", START_TIME, temperature=50),
    ]
    cities = [(1, "Ash", None, 0.0, 0.0), city_row(None, "Elm")]
    expected = [
        (3, None, 2024, 2, False, 1, 1, 2.0, 2.0, 2.0),
        (3, None, 2024, 3, False, 1, 1, 6.0, 6.0, 6.0),
        (3, None, 2024, 3, True, 1, 1, None, None, None),
        (2, None, 2024, 2, None, 1, 1, 2.0, 2.0, 2.0),
        (2, None, 2024, 3, None, 2, 1, 6.0, 6.0, 6.0),
        (1, None, None, None, None, 3, 1, 4.0, 2.0, 6.0),
        (0, None, None, None, None, 3, 1, 4.0, 2.0, 6.0),
    ]
    snapshot = write_snapshot(tmp_path, {"raw_weather": readings, "cities": cities})
    assert_same_rows(reports.country_calendar_rollup(spark, snapshot), expected)


def test_wind_speed_bins_round_down_to_tens_and_cap_at_fifty(spark, tmp_path):
    winds = [("N", 0), (" n ", 9.9), ("N", 10), ("NNW", 75), ("N", -1), ("NORTH", 5)]
    readings = [
        reading(n, "Ash", START_TIME, wind_dir=direction, wind_speed=speed)
        for n, (direction, speed) in enumerate(winds)
    ]
    snapshot = write_snapshot(
        tmp_path, {"raw_weather": readings, "cities": [city_row(1, "Ash")]}
    )
    expected = [(1, "N", 0, 2, 0.5), (1, "N", 10, 1, 0.25), (1, "NNW", 50, 1, 0.25)]
    assert_same_rows(reports.wind_rose(spark, snapshot), expected)


def test_conditions_are_lowercased_and_trimmed_of_spaces_but_not_tabs(spark, tmp_path):
    description_lists = [["Fog"], [" FOG ", "Rain"], ["fog"], ["fog\t"], [" "], []]
    readings = [
        reading(n, "Ash", START_TIME, weather_descriptions=descriptions)
        for n, descriptions in enumerate(description_lists)
    ]
    shares_df = reports.condition_shares(
        spark, write_snapshot(tmp_path, {"raw_weather": readings})
    )
    assert_same_rows(shares_df, [(None, "fog", 3, 0.75), (None, "fog\t", 1, 0.25)])


def test_extremes_use_inclusive_bounds_and_break_ties_by_lowest_id(spark, tmp_path):
    values = [("Ash", 60), ("Ash", 61), ("Elm", 60), ("Elm", -90), ("Elm", -91)]
    readings = [
        reading(n, name, START_TIME, temperature=value)
        for n, (name, value) in enumerate(values)
    ]
    snapshot = write_snapshot(
        tmp_path,
        {"raw_weather": readings, "cities": [city_row(1, "Ash"), city_row(2, "Elm")]},
    )
    ranks = [
        ("warmest", 1, 1, 60.0),
        ("warmest", 2, 2, 60.0),
        ("coldest", 1, 2, -90.0),
        ("coldest", 2, 1, 60.0),
    ]
    assert_same_rows(
        reports.daily_extreme_cities(spark, snapshot),
        [(START_TIME.date(), *rank) for rank in ranks],
    )


def test_day_over_day_change_has_half_hour_tolerance_and_breaks_ties_by_earliest_call(
    spark, tmp_path
):
    times = {
        1: time_at(hours=1),
        2: START_TIME,
        3: time_at(hours=24.5),
        4: time_at(hours=25.5, microseconds=1),
    }
    readings = [reading(n, "Ash", time, temperature=n * n) for n, time in times.items()]
    changes_df = reports.day_over_day_change(
        spark, write_snapshot(tmp_path, {"raw_weather": readings})
    )
    assert_same_rows(
        changes_df,
        [
            (3, 9.0, 2, 4.0, 5.0),
            *[(n, float(n * n), None, None, None) for n in (1, 2, 4)],
        ],
    )


def test_rain_spell_ends_on_two_hour_gap_or_dry_reading_and_ignores_negative_values(
    spark, tmp_path
):
    amounts = [(0, 1), (0, 9), (1, -1), (1.5, 2), (3.5, 3), (4, 0), (4.5, 4)]
    readings = [
        reading(n, "Ash", time_at(hours=hour), precip=amount)
        for n, (hour, amount) in enumerate(amounts)
    ]
    spells = [(0, 1.5, 2, 2.0), (3.5, 3.5, 1, 3.0), (4.5, 4.5, 1, 4.0)]
    expected = [
        ("Ash", time_at(hours=start), time_at(hours=end), *metrics)
        for start, end, *metrics in spells
    ]
    assert_same_rows(
        reports.rain_spells(spark, write_snapshot(tmp_path, {"raw_weather": readings})),
        expected,
    )


def test_stuck_feed_requires_three_hours_and_ignores_incomplete_readings(
    spark, tmp_path
):
    constant_measures = {
        "temperature": 5,
        "humidity": 40,
        "pressure": 1000,
        "wind_speed": 3,
    }
    calls = [
        ("Ash", START_TIME),
        ("Ash", time_at(hours=3)),
        ("Elm", START_TIME),
        ("Elm", time_at(hours=3, microseconds=-1)),
    ]
    readings = [reading(n, *call, **constant_measures) for n, call in enumerate(calls)]
    readings.append(reading(9, "Ash", time_at(hours=1), temperature=7))
    runs_df = monitoring.stuck_feed_runs(
        spark, write_snapshot(tmp_path, {"raw_weather": readings})
    )
    assert_same_rows(runs_df, [(0, "Ash", START_TIME, time_at(hours=3), 2, 5.0)])


def test_outage_requires_three_failures_and_ignores_duplicate_rows(spark, tmp_path):
    statuses = [400, 599, 500, 200, 500, 500]
    calls = [
        response(n, "Ash", time_at(hours=n), status=status)
        for n, status in enumerate(statuses)
    ]
    outages_df = monitoring.api_outage_episodes(
        spark, write_snapshot(tmp_path, {"api_responses": [*calls, calls[-1]]})
    )
    assert_same_rows(
        outages_df, [(0, "Ash", START_TIME, time_at(hours=2), 3, time_at(hours=3))]
    )


def test_ingestion_lag_allows_negatives_counts_two_hours_as_late_and_uses_discrete_percentiles(
    spark, tmp_path
):
    hour_micros = 3_600_000_000
    readings = [
        (n, "Ash", None, time_at(hours=-lag), START_TIME, None)
        for n, lag in enumerate([-1, 1, 2, 30])
    ]
    lags_df = monitoring.ingestion_lag(
        spark, write_snapshot(tmp_path, {"raw_weather": readings})
    )
    assert_same_rows(
        lags_df,
        [
            (
                None,
                START_TIME.date(),
                4,
                2,
                hour_micros,
                30 * hour_micros,
                30 * hour_micros,
            )
        ],
    )
