"""Builders for small corpus tables. All texts, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """row row_key node items block sketch score held_out predicted kept component_id shard start ids piece
    length number offset digest payload host path rule verdict hits terms position positive turn col""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ſ K \u00a0 e\u0301 😀 \x00",
    "a<|endoftext|>b ~ c~d",
    "z" * 70_000,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba ko ri mel tan su vo ne gal pi dor fe lu wen ha zi".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [16, 1, 2])[0] for word in words)


def table(spark: SparkSession, name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame with the named schema plus ``CONFLICTING_COLUMNS``."""
    df = create_small_dataframe(spark, rows, SCHEMAS[name]).repartition(3)
    return df.select(
        "*", *[lit(f"my {column}").alias(column) for column in CONFLICTING_COLUMNS]
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all corpus tables to Parquet, including ``CONFLICTING_COLUMNS``. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(
            StructType.fromDDL(
                ", ".join([ddl, *(f"`{col}` string" for col in CONFLICTING_COLUMNS)])
            )
        )
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def stored_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a table's rows with PyArrow, independently of Spark."""
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=StructType.fromDDL(SCHEMAS[name]).names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
