"""Audits for payload values that staging cannot cast and raw columns that conflict with their payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from skyledger.functions.json_text import quote_numbers
from skyledger.functions.times import parse_iso
from skyledger.ingest.batches import ENVELOPE_FIELDS, TIMESTAMP_FIELDS
from skyledger.models.staging import NUMBER_FIELDS, PAYLOAD_COLUMN
from skyledger.operators.json_fields import (
    NORMALIZED_TEXT,
    SCALAR,
    Field,
    FieldType,
    extract_fields,
)
from skyledger.operators.number_search import may_hold_malformed_number


def malformed_numbers(raw: DataFrame) -> DataFrame:
    """Return one row per value that would fail strict staging, with its ``raw_text`` (null for objects and arrays).

    All payloads are prefiltered, and only those that may contain a malformed number are parsed. The parser normalises
    numeric literals, so the few failing payloads are parsed again with their numbers quoted, to report each value
    exactly as the service sent it.
    """

    def extract_numbers_as(field_type: FieldType, df: DataFrame) -> DataFrame:
        return extract_fields(
            df,
            PAYLOAD_COLUMN,
            {
                name: Field(field.path, field_type)
                for name, field in NUMBER_FIELDS.items()
            },
        )

    failure_conditions = [
        f"{name} IS NOT NULL AND {field.kind.convert(name)} IS NULL"
        for name, field in NUMBER_FIELDS.items()
    ]
    invalid_rows = (
        extract_numbers_as(
            NORMALIZED_TEXT,
            raw.filter(
                may_hold_malformed_number(col(PAYLOAD_COLUMN), NUMBER_FIELDS.values())
            ),
        )
        .filter(" OR ".join(failure_conditions))
        .select(
            "id",
            quote_numbers(col(PAYLOAD_COLUMN)).alias(PAYLOAD_COLUMN),
            array(*map(expr, failure_conditions)).alias("fails"),
        )
    )
    stack_args = ", ".join(
        f"fails[{index}], '{name}', {name}" for index, name in enumerate(NUMBER_FIELDS)
    )
    return (
        extract_numbers_as(SCALAR, invalid_rows)
        .selectExpr(
            "id",
            f"stack({len(NUMBER_FIELDS)}, {stack_args}) AS (failed, column_name, raw_text)",
        )
        .filter("failed")
        .drop("failed")
    )


def metadata_problems(raw: DataFrame) -> DataFrame:
    """Return one row per raw row and envelope column that does not match the payload's metadata.

    ``no_metadata``: the metadata has no usable value. ``no_column``: the column is null and could be restored
    from ``metadata_text``. ``different``: the two values differ.
    """

    def check_column(name: str) -> Column:
        column = col(name)
        metadata_text = col(f"stated_{name}")
        metadata_value = (
            parse_iso(metadata_text) if name in TIMESTAMP_FIELDS else metadata_text
        )
        problem = (
            when(metadata_value.isNull(), "no_metadata")
            .when(column.isNull(), "no_column")
            .when(column != metadata_value, "different")
        )
        return struct(
            lit(name).alias("column_name"),
            problem.alias("problem"),
            metadata_text.alias("metadata_text"),
        )

    with_metadata = extract_fields(
        raw,
        PAYLOAD_COLUMN,
        {f"stated_{name}": field for name, field in ENVELOPE_FIELDS.items()},
    )
    return with_metadata.select(
        "id", inline(array(*map(check_column, ENVELOPE_FIELDS)))
    ).filter("problem IS NOT NULL")
