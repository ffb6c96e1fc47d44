"""Check that jobs with a fast path for small inputs return the same results above their size thresholds."""

import pytest

from skyledger.ingest.queries import load_metrics
from skyledger.models.queries import fact_weather
from skyledger.operators import joins, proximity
from skyledger.quality.queries import neighbour_temperature_check
from skyledger.reports.queries import star_join_export
from skyledger.statements import statement
from skyledger.warehouse import raw
from skyledger.warehouse.queries import raw_dedup_compaction
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.rows import session_settings

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(raw, "MAX_BROADCAST_OFFERS", 0)
    monkeypatch.setattr(proximity, "VALUES_PER_TASK", 1)
    monkeypatch.setattr(proximity, "POINTS_PER_SLICE", 1)
    monkeypatch.setattr(joins, "MAX_ROWS_UNSALTED", 0)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 1.0)
    with session_settings(spark, {joins.MAX_BROADCAST_SETTING: "0"}):
        yield


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("query", "name"),
    [
        (star_join_export, "weather_wide"),
        (load_metrics, "load_metrics"),
        (raw_dedup_compaction, "compacted_readings"),
        (neighbour_temperature_check, "neighbour_temperatures"),
    ],
)
def test_results_match_sql_above_size_thresholds(spark, awkward_dir, query, name):
    assert_matches_sql(query(spark, awkward_dir), statement(name), awkward_dir)


def test_city_list_is_broadcast_only_within_size_threshold(spark, awkward_dir):
    assert "BroadcastHashJoin" in get_physical_plan(fact_weather(spark, awkward_dir))
    with session_settings(spark, {joins.MAX_BROADCAST_SETTING: "1000"}):
        assert "Broadcast" not in get_physical_plan(fact_weather(spark, awkward_dir))
