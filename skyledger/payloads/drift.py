"""Schema drift detection: the fields and types the service has sent, and when they appeared."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, pandas_udf

from skyledger.functions.json_text import mask_values, is_object_sql
from skyledger.models.staging import PAYLOAD_COLUMN, call_time
from skyledger.session import checkpoint

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def schema_drift(raw: DataFrame) -> DataFrame:
    """Return the payload count, share of payloads, and first and last call time per field path and JSON type.

    Nested objects are traversed to any depth; arrays are not traversed. Payloads are first grouped by their text
    with the values masked, so each shape is validated and traversed once, however many rows share it.
    """
    by_shape = raw.groupBy(mask_values(col(PAYLOAD_COLUMN)).alias("shape")).agg(
        count("*").alias("payloads"),
        F.min(call_time()).alias("first_seen"),
        F.max(call_time()).alias("last_seen"),
    )
    shapes = checkpoint(by_shape).where(is_object_sql("shape"))
    return (
        shapes.select(
            "payloads",
            "first_seen",
            "last_seen",
            inline(_extract_paths_and_types(col("shape"))),
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            (F.sum("payloads") / shapes.agg(F.sum("payloads")).scalar()).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _extract_paths_and_types(shape: Column) -> Column:
    """Return the distinct field paths and types of a valid JSON object."""

    def extract_paths(json_text: str) -> list[dict[str, str]]:
        typed_paths = set()
        stack = [("", json.loads(json_text))]
        while stack:
            prefix, document = stack.pop()
            for key, value in document.items():
                path = prefix + key.encode(errors="replace").decode()
                typed_paths.add((path, _JSON_TYPES.get(type(value), "number")))
                if isinstance(value, dict):
                    stack.append((path + ".", value))
        return [
            {"path": path, "json_type": json_type} for path, json_type in typed_paths
        ]

    @pandas_udf("array<struct<path: string, json_type: string>>")
    def extract_paths_udf(json_texts: pd.Series) -> pd.Series:
        return json_texts.map(extract_paths)

    return extract_paths_udf(shape)
