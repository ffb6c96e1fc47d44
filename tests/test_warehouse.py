"""Tests for warehouse tables: defaults, rebuilds, merges, releases, compaction and layout. Crashes are simulated."""

from datetime import timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger.files import read_metadata, write_metadata
from skyledger.functions.times import utc_now
from skyledger.models import star
from skyledger.models.staging import build_staging
from skyledger.quality.suite import CHECK_RESULTS, CHECK_VERDICTS
from skyledger.reports import export
from skyledger.reports.last_day import report_from_marts
from skyledger.session import create_small_dataframe, materialize
from skyledger.sources.tables import SNAPSHOT_TIME, read_table
from skyledger.statements import statement
from skyledger.warehouse import catalog, layout, marts, releases
from skyledger.warehouse.catalog import Day, Table, TableSpec, Warehouse
from skyledger.warehouse.compaction import REMOVED_READINGS, compact_raw_table
from skyledger.warehouse.raw import import_history, last_id, raw_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import START_TIME, time_at, city_row, reading, table


def assert_marts_match(warehouse, data_dir):
    for spec in marts.MART_SPECS:
        assert_matches_sql(
            warehouse.read("analytics", spec.name).select(spec.columns),
            statement(spec.name),
            data_dir,
        )


def test_omitted_columns_use_defaults_and_explicit_nulls_are_preserved(
    spark, warehouse
):
    raw_df = table(
        spark,
        "raw_weather",
        [
            (1, "Ash", "{}", START_TIME, None, None),
            (2, "Elm", "{}", START_TIME, None, None),
        ],
    )
    import_history(warehouse, raw_df.filter("id = 1"))
    import_history(
        warehouse, raw_df.filter("id = 2").drop("source", "ingestion_timestamp")
    )
    explicit, omitted = raw_table(warehouse).read().orderBy("id").collect()
    assert (explicit.source, explicit.ingestion_timestamp, omitted.source) == (
        None,
        None,
        "primary_api",
    )
    assert abs(utc_now() - omitted.ingestion_timestamp) < timedelta(minutes=5)


def test_repeated_import_inserts_only_missing_rows(spark, warehouse):
    history = [reading(raw_id, "Ash", START_TIME) for raw_id in (1, 2, 3)]
    for rows in (history[1:2], history, history):
        raw = import_history(warehouse, table(spark, "raw_weather", rows))
    assert_same_rows(raw.rows(), history)


def test_last_id_falls_back_to_table_when_metadata_is_missing(spark, warehouse):
    raw_table(warehouse).append(
        table(spark, "raw_weather", [reading(41, "Ash", START_TIME)])
    )
    assert last_id(warehouse) == 41


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    valid_path = tmp_path / "whole.json"
    truncated_path = tmp_path / "torn.json"
    write_metadata(spark, str(valid_path), last_id=1234)
    truncated_path.write_text(valid_path.read_text()[:-3])
    assert [
        read_metadata(spark, str(path))
        for path in (valid_path, truncated_path, tmp_path / "absent")
    ] == [{"last_id": 1234}, {}, {}]


def test_import_shuffles_only_to_avoid_small_files(spark, monkeypatch):
    monkeypatch.setattr(catalog, "MIN_ROWS_PER_FILE", 50)

    def import_and_count_files(day_expr):
        timestamp_expr = f"TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int({day_expr})) AS api_call_timestamp"
        history_df = spark.range(400, numPartitions=4).selectExpr(
            "id", "'Ash' AS city_name", timestamp_expr
        )
        stored_df = import_history(Warehouse.scratch(spark), history_df).read()
        assert_same_rows(stored_df.select(history_df.columns), history_df)
        return len(stored_df.inputFiles())

    assert import_and_count_files(day_expr="id div 200") == 4
    assert import_and_count_files(day_expr="id % 5") == 5


def test_published_models_and_downstream_outputs_match_reference_sql(
    spark, awkward_dir
):
    warehouse = Warehouse.scratch(spark, marts_namespace="dashboards")
    import_history(warehouse, read_table(spark, awkward_dir, "raw_weather"))
    warehouse.table(marts.CITY_LIST).replace(read_table(spark, awkward_dir, "cities"))
    stale_df = build_staging(
        table(spark, "raw_weather", [reading(1, "Gone", time_at(days=-400))])
    )
    marts.merge_increment(
        warehouse,
        stale_df,
        table(spark, "cities", [city_row(99, "Gone")]),
        increment_no=5,
    )

    marts.publish_models(warehouse)

    assert spark.catalog.tableExists(f"{warehouse.prefix}dashboards.fact_weather")
    assert_marts_match(warehouse, awkward_dir)
    assert_matches_sql(
        warehouse.read("staging", "stg_weather"), statement("stg_weather"), awkward_dir
    )
    report_df = report_from_marts(
        *[warehouse.read("analytics", mart) for mart in star.MARTS], SNAPSHOT_TIME
    )
    assert_matches_sql(report_df, statement("city_temperature_24h"), awkward_dir)
    for _ in range(2):
        exported_df = export.export_wide(warehouse, export.wide_from_marts(warehouse))
    assert_matches_sql(exported_df, statement("weather_wide"), awkward_dir)


def test_failed_rebuild_preserves_existing_marts(spark, warehouse):
    raw = import_history(
        warehouse,
        table(
            spark,
            "raw_weather",
            [reading(1, "Ash", START_TIME), reading(2, "Ash", None)],
        ),
    )
    warehouse.table(marts.CITY_LIST).replace(
        table(spark, "cities", [city_row(1, "Ash")])
    )
    marts.publish_models(warehouse)
    rows_before = [collect_rows(mart.read()) for mart in marts.mart_tables(warehouse)]

    with pytest.raises(SparkRuntimeException, match="Power cut"):
        marts.publish_models(
            warehouse,
            build_staging(raw.read()).filter(
                "assert_true(id < 0, 'Power cut') IS NULL"
            ),
        )

    for mart, rows in zip(marts.mart_tables(warehouse), rows_before, strict=True):
        spark.catalog.refreshTable(mart.name)
        assert_same_rows(mart.read(), rows)


def test_replace_clears_stale_partitions_only_within_scope(spark, warehouse):
    spec = TableSpec(
        "staging",
        "times",
        "time timestamp_ntz",
        version="version",
        day=Day("date", "time"),
    )
    target_table = warehouse.table(spec)

    def replace_and_read(rows, **scope):
        target_table.replace(
            create_small_dataframe(spark, rows, "time timestamp_ntz, version bigint"),
            **scope,
        )
        reopened_table = Warehouse(
            spark, warehouse.location, Warehouse.scratch(spark).prefix
        ).table(spec)
        assert_same_rows(reopened_table.read(), target_table.read())
        return target_table.read().select("time", "version")

    rows = [
        (time, version)
        for time in (START_TIME, time_at(days=1), None)
        for version in (1, 10)
    ]
    assert_same_rows(replace_and_read(rows), rows)
    assert_same_rows(
        replace_and_read([(time_at(hours=1), 1)], version=1),
        [(time_at(hours=1), 1), *rows[1::2]],
    )
    assert_same_rows(
        replace_and_read([(START_TIME, 2)], days=[START_TIME.date(), None]),
        [(START_TIME, 2), (time_at(days=1), 10)],
    )
    assert_same_rows(
        replace_and_read([], days=[]), [(START_TIME, 2), (time_at(days=1), 10)]
    )
    assert_same_rows(replace_and_read([]), [])


def test_incremental_merges_match_full_rebuild(spark, warehouse, awkward_dir):
    staged_df = materialize(
        build_staging(read_table(spark, awkward_dir, "raw_weather"))
    )
    cities = read_table(spark, awkward_dir, "cities")
    for increment_no, condition in [
        (0, "id < 20"),
        (1, "id >= 20"),
        (0, "id < 20"),
        (1, "id >= 20"),
    ]:
        marts.merge_increment(
            warehouse, staged_df.filter(condition), cities, increment_no
        )
    assert_marts_match(warehouse, awkward_dir)


def test_readers_see_latest_release_that_passed_checks(spark, warehouse):
    cities = table(spark, "cities", [city_row(1, "Ash"), city_row(2, "Elm")])
    valid_row = reading(1, "Ash", START_TIME, temperature=5, humidity=50)
    invalid_row = reading(2, "Elm", time_at(days=1), temperature=6)

    def try_publish(run_no, *readings):
        result_df = releases.publish_if_checks_pass(
            warehouse,
            build_staging(table(spark, "raw_weather", readings)),
            cities,
            run_no,
        )
        return {(row.published, row.visible_rows) for row in result_df.collect()}

    assert try_publish(1, invalid_row) == {(False, 0)}
    assert try_publish(2, valid_row) == {(True, 1)}
    assert try_publish(3, valid_row, invalid_row) == {(False, 1)}
    assert_same_rows(
        warehouse.read("analytics", "fact_weather").select("city_id", "temperature"),
        [(1, 5.0)],
    )
    assert_same_rows(
        warehouse.table(CHECK_VERDICTS).read(),
        [(2, False, 1), (0, True, 2), (2, False, 3)],
    )
    assert warehouse.table(CHECK_RESULTS).read().count() == 3 * 19
    with pytest.raises(ValueError, match="not newer"):
        try_publish(2, invalid_row)


def test_invalid_rows_are_quarantined_with_reason(spark, warehouse):
    readings = [
        reading(1, "Ash", START_TIME, temperature=5, humidity=50),
        reading(2, "Ash", START_TIME, temperature=5),
    ]
    cities = table(
        spark,
        "cities",
        [
            city_row(1, "Ash"),
            city_row(2, "Elm"),
            city_row(3, "Elm"),
            city_row(None, "Fir"),
        ],
    )
    valid_readings_df, valid_cities_df = releases.quarantine_invalid_rows(
        warehouse,
        build_staging(table(spark, "raw_weather", readings)),
        cities,
        run_no=1,
    )
    assert_same_rows(valid_readings_df.select("id"), [(1,)])
    assert_same_rows(valid_cities_df, [city_row(1, "Ash")])
    assert_same_rows(
        warehouse.table(releases.SCREENED_READINGS).read().select("id", "problem"),
        [(2, "null_humidity")],
    )
    assert_same_rows(
        warehouse.table(releases.SCREENED_CITIES).read().select("city_id", "problem"),
        [(2, "repeated_city_name"), (3, "repeated_city_name"), (None, "null_city_id")],
    )


RETAINED_ROWS = [
    reading(2, "Ash", START_TIME, temperature=2),
    reading(6, "Ash", time_at(days=2)),
]
REMOVED_ROWS = [
    (1, "Ash", None, START_TIME, START_TIME, None),
    reading(3, "Ash", START_TIME, temperature=3),
    reading(4, "Ash", None),
    reading(5, "x" * 101, time_at(days=1)),
]


def assert_compacted(warehouse):
    assert_same_rows(raw_table(warehouse).read().drop("call_date"), RETAINED_ROWS)
    reasons = [
        ("null_api_response", None),
        ("duplicate", 2),
        ("null_api_call_timestamp", None),
    ]
    expected = [
        row + reason
        for row, reason in zip(
            REMOVED_ROWS, [*reasons, ("city_name_too_long", None)], strict=True
        )
    ]
    assert_same_rows(warehouse.table(REMOVED_READINGS).read(), expected)


def test_compaction_rewrites_only_partitions_with_removed_rows(spark, warehouse):
    raw = import_history(
        warehouse, table(spark, "raw_weather", RETAINED_ROWS + REMOVED_ROWS)
    )
    unaffected_files = {
        path for path in raw.read().inputFiles() if "2024-03-03" in path
    }
    assert_same_rows(
        compact_raw_table(warehouse).select("id", "copies"), [(2, 2), (6, 1)]
    )
    assert_compacted(warehouse)
    assert unaffected_files and unaffected_files < set(raw.read().inputFiles())

    assert_same_rows(
        compact_raw_table(warehouse).select("id", "copies"), [(2, 1), (6, 1)]
    )
    assert_compacted(warehouse)


def test_compaction_recovers_from_crash_without_data_loss(
    spark, warehouse, monkeypatch
):
    raw = import_history(
        warehouse, table(spark, "raw_weather", RETAINED_ROWS + REMOVED_ROWS)
    )
    original_replace = Table.replace

    def clear_partition_and_crash(self, rows, **scope):
        if self.name != raw.name:
            return original_replace(self, rows, **scope)
        original_replace(self, rows.limit(0), days=[START_TIME.date()])
        assert self.read_days([START_TIME.date()]).isEmpty()
        raise OSError("Power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="Power cut"):
        patch.setattr(Table, "replace", clear_partition_and_crash)
        compact_raw_table(warehouse)
    compact_raw_table(warehouse)
    assert_compacted(warehouse)


def test_compaction_aborts_on_row_count_mismatch(spark, warehouse):
    duplicate_id_rows = [reading(1, "Ash", START_TIME), reading(1, None, START_TIME)]
    raw = import_history(warehouse, table(spark, "raw_weather", duplicate_id_rows))
    with pytest.raises(RuntimeError, match="don't add up"):
        compact_raw_table(warehouse)
    assert raw.read().count() == 2


def test_clustered_copy_preserves_all_rows(spark, warehouse, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_weather")
    layout.write_clustered_by_city(warehouse, raw_df)
    assert_same_rows(
        warehouse.table(layout.RAW_BY_CITY).read().select(raw_df.columns), raw_df
    )
