"""Read, validate and write the city list as CSV files with a header row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    desc,
    explode,
    from_csv,
    regexp_extract,
    when,
)

from skyledger import schemas
from skyledger.functions.numbers import decimal_number_sql, whole_number_sql
from skyledger.models.star import CITY_COLUMNS
from skyledger.session import checkpoint, run_concurrently
from skyledger.warehouse.catalog import TableSpec, Warehouse
from skyledger.warehouse.marts import CITY_LIST

log = logging.getLogger(__name__)

HEADER = ",".join(CITY_COLUMNS)

# ``line_text`` holds the malformed line, or null for an edition with no records.
REJECTED_EDITIONS = TableSpec(
    "staging", "refused_city_editions", "edition int, problem string, line_text string"
)

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's CSV parser tolerates unclosed quotes and wrong field counts, so validate lines with a regex first.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = (
    rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(CITY_COLUMNS) - 1}}}\z"
)

_NUMERIC_CASTS = {
    "city_id": whole_number_sql("fields.city_id", "bigint", padded=False),
    "latitude": decimal_number_sql("fields.latitude", padded=False),
    "longitude": decimal_number_sql("fields.longitude", padded=False),
}


def write_city_list(cities: DataFrame, path: str) -> None:
    """Export a city list to a new directory as CSV files with headers."""
    cities.select(*CITY_COLUMNS).write.options(header=True, **_CSV_OPTIONS).csv(path)


def read_city_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a city list, failing on malformed records. An empty field is null and ``""`` is an empty string."""
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return (
        spark.read.schema(schemas.CITIES).options(**options, **_CSV_OPTIONS).csv(path)
    )


def write_editions(lines: DataFrame, path: str) -> None:
    """Write a table of CSV lines to a new directory as text files partitioned by ``edition``."""
    sorted_lines = lines.sortWithinPartitions("edition", "line_id")
    sorted_lines.select("line_text", "edition").write.partitionBy("edition").text(path)


def read_editions(spark: SparkSession, path: str) -> DataFrame:
    """Return ``edition`` and ``line_text`` for every CSV line in the ``edition=N`` partitions under ``path``."""
    edition = regexp_extract(
        "_metadata.file_path", r"/edition=(-?\d+)/[^/]+$", 1
    ).try_cast("int")
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        edition.alias("edition"), col("value").alias("line_text")
    ).filter("edition IS NOT NULL")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into five typed columns, adding ``is_record`` (neither empty nor a header) and ``malformed``."""
    line_text = col("line_text")
    fields = from_csv(
        line_text, ", ".join(f"{name} string" for name in CITY_COLUMNS), _CSV_OPTIONS
    )
    cast_failed = " OR ".join(
        f"fields.{name} IS NOT NULL AND {expr} IS NULL"
        for name, expr in _NUMERIC_CASTS.items()
    )
    is_record = ~line_text.isin("", HEADER)
    return lines.withColumn(
        "fields", explode(array(when(line_text.rlike(_RECORD_PATTERN), fields)))
    ).select(
        "edition",
        line_text,
        *[
            F.expr(_NUMERIC_CASTS.get(name, f"fields.{name}")).alias(name)
            for name in CITY_COLUMNS
        ],
        is_record.alias("is_record"),
        (is_record & F.expr(f"fields IS NULL OR {cast_failed}")).alias("malformed"),
    )


def get_valid_editions(parsed: DataFrame) -> DataFrame:
    """Return the editions that have at least one record and no malformed lines."""
    editions = (
        parsed.filter("is_record")
        .groupBy("edition")
        .agg(bool_or("malformed").alias("refused"))
    )
    return editions.filter("NOT refused").select("edition")


def get_latest_valid_edition(parsed: DataFrame) -> DataFrame | None:
    """Return the records of the highest-numbered valid edition, or None if no edition is valid."""
    latest = get_valid_editions(parsed).orderBy(desc("edition")).first()
    return (
        parsed.filter(f"is_record AND edition = {latest.edition}").select(*CITY_COLUMNS)
        if latest
        else None
    )


def get_rejections(parsed: DataFrame) -> DataFrame:
    """Return one row for each malformed line and each edition with no records."""
    malformed = parsed.filter("malformed").selectExpr(
        "edition", "'malformed_line' AS problem", "line_text"
    )
    empty_editions = (
        parsed.groupBy("edition")
        .agg(bool_or("is_record").alias("filled"))
        .filter("NOT filled")
    )
    return malformed.union(empty_editions.selectExpr("edition", "'no_records'", "NULL"))


def load_city_editions(warehouse: Warehouse, path: str) -> None:
    """Overwrite the city list with the latest valid edition under ``path``, if any, and record rejected editions."""
    parsed = checkpoint(parse_lines(read_editions(warehouse.spark, path)))

    def replace_city_list() -> None:
        records = get_latest_valid_edition(parsed)
        if records is None:
            log.warning("No edition in %s is sound; the city list stays as it is", path)
        else:
            warehouse.table(CITY_LIST).replace(records)

    run_concurrently(
        warehouse.spark,
        replace_city_list,
        lambda: warehouse.table(REJECTED_EDITIONS).replace(get_rejections(parsed)),
    )
