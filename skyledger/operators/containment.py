"""JSON containment search (query by example)."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    exists,
    explode,
    expr,
    is_variant_null,
    lit,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from skyledger.functions.json_text import is_object_sql, contains_quoted

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ ]+")
# These Unicode escapes are the only other way to encode plain text in JSON.
_ASCII_ESCAPE = r"\\u00[2-7]"
_NUMBER_TYPE = r"^(BIGINT|DOUBLE|DECIMAL)"


def search(
    df: DataFrame, column: str, probes: Mapping[int, Mapping[str, Any]]
) -> DataFrame:
    """Return each row once per probe that the JSON object in ``column`` contains, with the probe id as ``probe``.

    An object contains a probe if it has all of the probe's keys and each value contains the probe's value. An
    array contains another if each expected element is contained in one of its elements. Scalars must match in
    both type and value. A substring prefilter avoids parsing rows that cannot match any probe.
    """
    text = col(column)
    prefilters = [_all(_prefilter_conditions(text, probe)) for probe in probes.values()]
    matched_ids = [
        when(contains(col("_document"), probe), lit(probe_id))
        for probe_id, probe in probes.items()
    ]
    return (
        df.filter(
            reduce(
                operator.or_,
                prefilters,
                text.contains("\\") & text.rlike(_ASCII_ESCAPE),
            )
        )
        .withColumn("_document", explode(array(try_parse_json(text))))
        .withColumn("_hits", array_compact(array(*matched_ids).cast("array<int>")))
        .withColumn(
            "probe",
            explode(
                expr(f"IF(size(_hits) > 0 AND {is_object_sql(column)}, _hits, NULL)")
            ),
        )
        .drop("_document", "_hits")
    )


def contains(value: Column, probe: Any) -> Column:
    """Check whether the variant ``value`` contains ``probe``, a ``json.loads`` result. Null means no match."""
    if probe is None:
        return is_variant_null(value)
    if isinstance(probe, Mapping):
        if not probe:
            return value.try_cast("map<string, variant>").isNotNull()
        return _all(_leaf_conditions(value, probe))
    if isinstance(probe, list):
        elements = value.try_cast("array<variant>")
        return elements.isNotNull() & _all(
            _any_contains(elements, expected) for expected in probe
        )
    value_type = schema_of_variant(value)
    if isinstance(probe, str):
        return (value.try_cast("string") == probe) & (value_type == "STRING")
    if isinstance(probe, bool):
        return (value.try_cast("boolean") == probe) & (value_type == "BOOLEAN")
    # Compare as both types: doubles cover values beyond the decimal's range or scale, decimals keep large integers exact.
    same_decimal = value.try_cast("decimal(38, 9)").eqNullSafe(
        lit(str(probe)).try_cast("decimal(38, 9)")
    )
    return (
        (value.try_cast("double") == float(probe))
        & value_type.rlike(_NUMBER_TYPE)
        & same_decimal
    )


def _leaf_conditions(
    value: Column, probe: Mapping[str, Any], path: str = "$"
) -> Iterator[Column]:
    """Yield one condition per probe leaf. Leaves are looked up by full path because every lookup makes a copy."""
    for key, expected in probe.items():
        if not _PLAIN_TEXT_PATTERN.fullmatch(key):
            members = try_variant_get(value, path, "map<string, variant>")
            yield contains(try_element_at(members, lit(key)), expected)
        elif expected and isinstance(expected, Mapping):
            yield from _leaf_conditions(value, expected, f'{path}["{key}"]')
        else:
            yield contains(
                try_variant_get(value, f'{path}["{key}"]', "variant"), expected
            )


def _any_contains(elements: Column, probe: Any) -> Column:
    return exists(elements, lambda element: contains(element, probe))


def _prefilter_conditions(text: Column, probe: Any) -> Iterator[Column]:
    """Yield cheap substring checks that every matching document passes, unless it escapes plain characters."""
    if probe is None:
        yield text.contains("null")
    elif isinstance(probe, str) and _PLAIN_TEXT_PATTERN.fullmatch(probe):
        yield contains_quoted(text, probe)
    elif isinstance(probe, Mapping):
        yield from _prefilter_conditions(text, [*probe.values(), *probe])
    elif isinstance(probe, list):
        for element in probe:
            yield from _prefilter_conditions(text, element)


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
