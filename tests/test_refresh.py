"""Check that an incremental refresh matches a full rebuild and skips unchanged days. Crashes are simulated."""

import pytest

from skyledger.models import star
from skyledger.models.staging import build_staging
from skyledger.warehouse import marts
from skyledger.warehouse import refresh as refreshing
from skyledger.warehouse.catalog import Table
from skyledger.warehouse.compaction import compact_raw_table
from skyledger.warehouse.raw import import_history, raw_table
from skyledger.warehouse.refresh import refresh_marts, refreshed_marts
from tests.comparison import assert_same_rows
from tests.rows import START_TIME, time_at, city_row, reading, table

FIRST, SECOND, THIRD = (time_at(days=days).date() for days in range(3))
HISTORY = [
    reading(1, "Ash", START_TIME, temperature=1),
    reading(2, "Elm", time_at(days=1), temperature=2),
    (3, "Fir", None, time_at(days=2), START_TIME, None),
    reading(4, "Ash", None),
]
CITIES = [city_row(1, "Ash"), city_row(2, "Elm"), city_row(3, "Fir")]


@pytest.fixture
def refresh(spark, warehouse):
    """Helper that stores a city list, refreshes the marts, compares them with a full build and returns rebuilt days."""

    def run_refresh(cities=CITIES):
        cities_df = table(spark, "cities", cities)
        warehouse.table(marts.CITY_LIST).replace(cities_df)
        rebuilt_days = refresh_marts(warehouse).days
        expected = star.build_models(
            build_staging(raw_table(warehouse).read()), cities_df
        )
        for mart in marts.mart_tables(warehouse):
            assert_same_rows(mart.rows(), getattr(expected, mart.spec.name))
        return rebuilt_days

    import_history(warehouse, table(spark, "raw_weather", HISTORY))
    assert run_refresh() == {FIRST, SECOND, THIRD, None}
    return run_refresh


def test_late_arriving_row_rebuilds_only_its_partition(spark, warehouse, refresh):
    fact_table = warehouse.table(marts.FACT_WEATHER)
    other_day_files = {
        path for path in fact_table.read().inputFiles() if str(FIRST) not in path
    }
    import_history(
        warehouse,
        table(
            spark, "raw_weather", [reading(0, "Elm", time_at(hours=5), temperature=3)]
        ),
    )
    assert refresh() == {FIRST}
    assert refresh() == set()
    assert other_day_files and other_day_files < set(fact_table.read().inputFiles())


def test_city_list_change_rebuilds_days_with_affected_names(refresh):
    assert (
        refresh(
            [city_row(1, "Ash", latitude=5.0), *CITIES[1:], city_row(4, "Never Polled")]
        )
        == set()
    )
    assert refresh([*CITIES, CITIES[1], CITIES[1]]) == {SECOND}
    assert refresh([CITIES[0], city_row(None, "Elm")]) == {SECOND, THIRD}


def test_unchanged_city_list_is_joined_only_to_names_from_reloaded_days(
    spark, warehouse, refresh, monkeypatch
):
    joined_days = []
    original_id_fingerprints = refreshing._id_fingerprints

    def spy_id_fingerprints(names_df, cities_df):
        joined_days.append({row.call_date for row in names_df.collect()})
        return original_id_fingerprints(names_df, cities_df)

    monkeypatch.setattr(refreshing, "_id_fingerprints", spy_id_fingerprints)
    import_history(
        warehouse, table(spark, "raw_weather", [reading(0, "Elm", time_at(hours=5))])
    )
    assert refresh() == {FIRST}
    assert refresh([CITIES[0], city_row(20, "Elm"), CITIES[2]]) == {FIRST, SECOND}
    assert joined_days == [{FIRST}, {FIRST, SECOND, THIRD, None}]


def test_compaction_deletes_propagate_to_marts(warehouse, refresh):
    compact_raw_table(warehouse)
    assert refresh() == {THIRD, None}
    assert refresh() == set()


def test_refresh_overwrites_externally_merged_rows(spark, warehouse, refresh):
    external_df = table(
        spark,
        "raw_weather",
        [reading(8, "Ash", START_TIME), reading(9, "Ash", time_at(days=9))],
    )
    marts.merge_increment(
        warehouse,
        build_staging(external_df),
        table(spark, "cities", CITIES),
        increment_no=5,
    )
    assert refresh() == {FIRST, SECOND, THIRD, None, time_at(days=9).date()}


def test_refresh_recovers_from_crash_even_if_source_change_is_reverted(
    refresh, monkeypatch
):
    original_replace = Table.replace

    def replace_then_crash(self, rows, **kwargs):
        original_replace(self, rows, **kwargs)
        if self.spec is marts.FACT_WEATHER:
            raise OSError("Power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="Power cut"):
        patch.setattr(Table, "replace", replace_then_crash)
        refresh([CITIES[0], city_row(20, "Elm"), CITIES[2]])
    assert refresh() == {SECOND}


def test_days_are_reprocessed_after_crash_during_checks(spark, warehouse):
    import_history(warehouse, table(spark, "raw_weather", HISTORY[:1]))
    with pytest.raises(OSError, match="Power cut"), refreshed_marts(warehouse):
        raise OSError("Power cut")
    assert refresh_marts(warehouse).days == {FIRST}
