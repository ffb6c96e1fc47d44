"""CLI tests. Each command uses a unique catalog prefix to simulate a new application without a metastore."""

import uuid

import pytest

from skyledger.cli import ACCESS_KEY_VARIABLE, EXIT_CHECKS_FAILED, main
from skyledger.functions.times import utc_now
from skyledger.plans.opening import open_warehouse
from skyledger.registry import discover_queries
from skyledger.sources.city_csv import HEADER
from tests.comparison import assert_same_rows
from tests.rows import START_TIME, time_at, document, reading, response, write_snapshot


def make_unique_prefix():
    return f"cli_{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def run(spark, tmp_path):
    body = '{"current":{"temperature":7,"humidity":50}}'
    tables = {
        "raw_weather": [
            reading(raw_id, "Ash", START_TIME, temperature=4, humidity=50)
            for raw_id in (1, 2)
        ],
        "api_responses": [response(1, "Ash", time_at(hours=1), body)],
        "load_documents": [document(1, 1, "Ash", time_at(hours=2), temperature=6)],
    }
    write_snapshot(tmp_path, tables)
    (tmp_path / "editions/edition=1").mkdir(parents=True)
    (tmp_path / "editions/edition=1/cities.csv").write_text(
        f"{HEADER}\n1,Ash,Norland,1,2\n"
    )

    def run_command(command):
        args = [
            arg.replace("~", str(tmp_path))
            for arg in f"{command} --warehouse ~/warehouse".split()
        ]
        return main([*args, "--prefix", make_unique_prefix()], spark)

    return run_command


def test_end_to_end_from_setup_to_report(spark, run, tmp_path):
    assert run("setup --history ~/raw_weather.parquet") == 0
    assert run("validate") == EXIT_CHECKS_FAILED
    assert run("compact") == 0
    assert (
        run(
            "hourly --landing ~/api_responses.parquet --cities ~/editions/edition=1/cities.csv"
        )
        == 0
    )
    assert run("validate --as-of 2024-03-01T02:00") == 0
    assert run("report --as-of 2024-03-01T02:00 --output ~/report") == 0
    assert run("export") == run("document") == 0
    assert run("stream latest-conditions --raw ~/warehouse/raw/raw_weather") == 0

    assert_same_rows(
        spark.read.parquet(str(tmp_path / "report")), [("Ash", 5.5, 7.0, 4.0, 2, 1)]
    )
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"), make_unique_prefix())
    assert (
        warehouse.read("analytics", "weather_wide").count()
        == warehouse.read("staging", "stg_weather").count()
        == 2
    )
    assert_same_rows(
        warehouse.read("analytics", "latest_conditions").select("id", "temperature"),
        [(3, 7.0)],
    )
    dictionary_df = warehouse.read("analytics", "data_dictionary")
    assert dictionary_df.filter("description IS NULL").isEmpty()
    city_key_df = dictionary_df.filter(
        "model = 'fact_weather' AND column_name = 'city_id'"
    )
    assert_same_rows(
        city_key_df.select("position", "data_type", "checks"),
        [(2, "bigint", "not_null, relationships")],
    )
    assert_same_rows(
        dictionary_df.filter("column_name = 'feels_like'").select(
            "model", "derived_from"
        ),
        [
            ("stg_weather", "raw_weather.api_response:current.feelslike"),
            ("fact_weather", "stg_weather.feels_like"),
        ],
    )


def test_reconcile_fails_after_load_until_changed_days_are_rebuilt(run):
    hourly_command = "hourly --changed-days --retries 0 --landing ~/api_responses.parquet --cities ~/editions/edition=1"
    assert run(hourly_command) == run("reconcile") == 0
    assert run("load --documents ~/load_documents.parquet") == 0
    assert run("reconcile") == EXIT_CHECKS_FAILED
    # The checks fail because the loaded document has no humidity.
    assert run(hourly_command) == EXIT_CHECKS_FAILED
    assert run("reconcile") == 0


def test_failing_release_passes_with_screened_flag(spark, run, tmp_path):
    assert run("setup --history ~/raw_weather.parquet") == 0
    assert (
        run("load --documents ~/load_documents.parquet")
        == run("seed --editions ~/editions")
        == 0
    )
    assert run("release") == EXIT_CHECKS_FAILED
    assert run("release --screened") == 0
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"), make_unique_prefix())
    assert warehouse.read("analytics", "fact_weather").count() == 2


def test_namespace_cannot_mix_plain_tables_and_releases(run):
    hourly_command = "hourly --landing ~/api_responses.parquet --cities ~/editions/edition=1/cities.csv --retries 0"
    assert run(hourly_command) == 0
    with pytest.raises(ValueError, match="are plain tables"):
        run("release")
    assert run("release --marts-namespace released") == 0
    with pytest.raises(ValueError, match="are releases"):
        run(f"{hourly_command} --marts-namespace released")
    assert run("validate --as-of 2024-03-01T02:00") == 0


def test_read_only_commands_do_not_create_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("report")
    assert not (tmp_path / "warehouse").exists()


def test_runs_query_by_name(spark, awkward_dir, capsys):
    assert all(query.__doc__ for query in discover_queries().values())
    assert main(["query", "dim_cities", "--data", awkward_dir], spark) == 0
    assert "Poleland" in capsys.readouterr().out


def test_runs_queries_and_sql_against_warehouse(spark, run, tmp_path):
    assert run("setup --history ~/raw_weather.parquet") == 0

    def run_query(*args):
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert (
            main(
                [
                    *args,
                    "--warehouse",
                    str(tmp_path / "warehouse"),
                    "--output",
                    output_path,
                ],
                spark,
            )
            == 0
        )
        return spark.read.parquet(output_path)

    freshness_args = [
        "query",
        "check_freshness",
        "--table",
        f"poll_list={tmp_path}/poll_list.parquet",
    ]
    assert (
        run_query(*freshness_args).first().age_seconds
        > (utc_now() - time_at(hours=1)).total_seconds()
    )
    assert (
        run_query(
            *freshness_args, "--set", "as_of=2024-03-01T03:00", "--set", "max_age=14400"
        )
        .first()
        .status
        == "fresh"
    )
    matches_df = run_query(
        "query",
        "payload_search",
        "--set",
        'probes=[{"x": 1}, {"current": {"humidity": 50}}]',
    )
    assert_same_rows(matches_df.select("probe", "id"), [(2, 1), (2, 2)])
    prefix = make_unique_prefix()
    assert_same_rows(
        run_query(
            "sql",
            f"SELECT sum(id) AS ids FROM {prefix}raw.raw_weather",
            "--prefix",
            prefix,
        ),
        [(3,)],
    )
    with pytest.raises(SystemExit, match="table poll_list"):
        run_query("query", "check_freshness")
    with pytest.raises(SystemExit, match="takes as_of, max_age, not clock"):
        run_query(*freshness_args, "--set", "clock=now")


def test_poll_requires_access_key_env_var(spark, monkeypatch):
    monkeypatch.delenv(ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="access key"):
        main(
            "poll --url http://weather.invalid --poll-list unread --landing unwritten".split(),
            spark,
        )
