"""Table-level lineage: the type, upstream dependencies and downstream dependents of each source and model."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.quality.suite import MODEL_CHECKS
from skyledger.session import run_concurrently, create_small_dataframe
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.descriptions import DESCRIPTIONS

LINEAGE = TableSpec(
    "analytics",
    "lineage",
    """object_name string, kind string, parents string, dependents string, row_count bigint, declared_checks int,
       description string""",
)


class LineageNode(NamedTuple):
    """A published object's layer, type and declared upstream dependencies."""

    layer: str
    kind: str
    parents: tuple[str, ...] = ()


LINEAGE_NODES = {
    "raw_weather": LineageNode("raw", "source"),
    "cities": LineageNode("staging", "seed"),
    "stg_weather": LineageNode("staging", "view", ("raw_weather",)),
    "dim_cities": LineageNode("analytics", "table", ("cities", "stg_weather")),
    "dim_time": LineageNode("analytics", "table", ("stg_weather",)),
    "fact_weather": LineageNode(
        "analytics", "table", ("stg_weather", "dim_cities", "dim_time")
    ),
}


def dependents(name: str) -> set[str]:
    """Return all objects that depend on ``name``, directly or transitively."""
    children = {child for child, node in LINEAGE_NODES.items() if name in node.parents}
    return children.union(*map(dependents, children))


def publish_lineage(warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the lineage table, including the current row count of each published object."""
    row_counts = run_concurrently(
        warehouse.spark,
        *[
            warehouse.read(node.layer, name).count
            for name, node in LINEAGE_NODES.items()
        ],
    )
    rows = []
    for (name, node), row_count in zip(LINEAGE_NODES.items(), row_counts, strict=True):
        check_count = sum(check.model == name for check in MODEL_CHECKS)
        dependency_fields = _format_names(node.parents), _format_names(dependents(name))
        rows.append(
            (
                name,
                node.kind,
                *dependency_fields,
                row_count,
                check_count,
                DESCRIPTIONS[name].text,
            )
        )
    table = warehouse.table(LINEAGE)
    table.replace(create_small_dataframe(warehouse.spark, rows, LINEAGE.schema))
    return table.read()


def _format_names(names: Iterable[str]) -> str | None:
    return ",".join(sorted(names)) or None
