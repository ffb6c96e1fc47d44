"""Extract typed columns from a JSON string column, parsing each row once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.json_text import preserve_number_literals_sql, parse_object_sql
from skyledger.functions.numbers import decimal_number_sql, whole_number_sql

# Prefix of the error message raised in strict mode.
MALFORMED_NUMBER = "Malformed number for"


class FieldType(NamedTuple):
    """Conversion from a JSON value to a column: the type to parse it as, and SQL that converts the parsed value."""

    parsed_as: str
    convert: Callable[[str], str]
    keeps_literals: bool = False


def _string_or_null_sql(value: str) -> str:
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


# A string's content, or the JSON text of any other value.
TEXT = FieldType("string", lambda value: value, keeps_literals=True)
# Like TEXT, but uses Spark's number formatting, which is cheaper for fields that are usually numeric.
NORMALIZED_TEXT = FieldType("string", lambda value: value)
# A string's content; null for any other value.
STRING = FieldType("variant", _string_or_null_sql)
# Like TEXT, but null for objects and arrays.
SCALAR = FieldType(
    "variant",
    lambda value: f"IF(schema_of_variant({value}) LIKE '%<%', NULL, CAST({value} AS string))",
)
# Numbers, which may be quoted and padded with spaces; null if malformed.
INT = FieldType("string", whole_number_sql)
DOUBLE = FieldType("string", decimal_number_sql)
# Array types: all elements as text, the first element only, and the string elements only.
TEXT_ARRAY = FieldType("array<string>", lambda value: value)
FIRST_TEXT = FieldType(
    "array<string>", lambda value: f"get({value}, 0)", keeps_literals=True
)
STRING_ONLY_ARRAY = FieldType(
    "array<variant>",
    lambda value: f"array_compact(transform({value}, v -> {_string_or_null_sql('v')}))",
)


class Field(NamedTuple):
    """A JSON field to extract: its case-sensitive, dot-separated path from the root, and its type."""

    path: str
    kind: FieldType

    @property
    def is_number(self) -> bool:
        return self.kind in (INT, DOUBLE)

    def parsed_in(self, document: str) -> str:
        """Return SQL for the field's unconverted value in a parsed document."""
        return ".".join([document, *(f"`{key}`" for key in self.path.split("."))])

    def value_in(self, document: str) -> str:
        """Return SQL for the field's converted value in a parsed document."""
        return self.kind.convert(self.parsed_in(document))


def extract_fields(
    rows: DataFrame, column: str, fields: Mapping[str, Field], strict: bool = False
) -> DataFrame:
    """Add one column per field, extracted from the JSON in ``column``.

    Missing paths, JSON nulls and input that is not exactly one JSON object all yield null. Malformed numbers
    also yield null, or fail the job if ``strict`` is set.
    """
    if not fields:
        return rows
    # The two generators block predicate pushdown. Without them, Spark would duplicate the parsing and conversion
    # in every predicate on an extracted column. Filters on other columns are still pushed down to the scan.
    parsed_df = rows.selectExpr(
        "*",
        f"explode(array({parse_object_sql(column, _struct_fields_ddl(fields.values()))})) AS _document",
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_document)",
        f"inline(array(struct({_conversions_sql(column, fields, strict)})))",
    )


def extract_fields_sql(
    table: str,
    passthrough_cols: Sequence[str],
    column: str,
    fields: Mapping[str, Field],
    strict: bool = False,
) -> str:
    """Return view SQL equivalent to ``extract_fields``. Queries that select only ``passthrough_cols`` skip parsing."""
    select_list = ", ".join(passthrough_cols)
    document_sql = parse_object_sql(column, _struct_fields_ddl(fields.values()))
    parsed_sql = (
        f"SELECT {select_list}, {column}, {document_sql} AS _document FROM {table}"
    )
    return f"SELECT {select_list}, {_conversions_sql(column, fields, strict)} FROM ({parsed_sql})"


def _struct_fields_ddl(fields: Iterable[Field]) -> list[str]:
    """Return the minimal schema for the fields as ``name: type`` entries. The parser skips everything else."""
    types: dict[str, str] = {}
    nested: dict[str, list[Field]] = {}
    for field in fields:
        key, _, subpath = field.path.partition(".")
        if subpath:
            nested.setdefault(key, []).append(Field(subpath, field.kind))
        else:
            types[key] = field.kind.parsed_as
    types |= {
        key: f"struct<{', '.join(_struct_fields_ddl(subfields))}>"
        for key, subfields in nested.items()
    }
    return [f"`{key}`: {data_type}" for key, data_type in types.items()]


def _conversions_sql(
    column: str, fields: Mapping[str, Field], strict: bool = False
) -> str:
    conversions = []
    for name, field in fields.items():
        parsed_sql = field.parsed_in("_document")
        value_sql = field.value_in("_document")
        if field.kind.keeps_literals:
            value_sql = preserve_number_literals_sql(
                value_sql, column, _struct_fields_ddl([field]), field.value_in
            )
        if strict and field.is_number:
            error_sql = (
                f"raise_error(concat('{MALFORMED_NUMBER} {name}: ', {parsed_sql}))"
            )
            value_sql = (
                f"IF({parsed_sql} IS NULL, NULL, coalesce({value_sql}, {error_sql}))"
            )
        conversions.append(f"{value_sql} AS `{name}`")
    return ", ".join(conversions)
