"""Read and write a tokenized corpus as ORC files sorted by ascending document id.

``<path>/tokens`` has one file per ``doc_id`` range and one row per document. ORC stores the token ids with integer
run-length encoding, in stripes that tasks can read independently. Each stripe has a row index with ``doc_id`` min/max
statistics and a Bloom filter per row group, so a lookup by id decodes only one row group.
``<path>/shards`` is written last and records each file's start offset in the global token stream.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
)

from skyledger.llm.tasks import lengths_to_offsets, sanitize_text, slice_text_batches
from skyledger.llm.tokens import broadcast_encoder
from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 16 * 2**20,
    row_index_stride: int = 1_000,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the token ids under ``path``, which must not exist yet.

    A null or empty text produces only ``end_id``. Rows with the same ``doc_id`` are ordered by text, and rows with
    a null ``doc_id`` sort last.
    """
    get_encoder = broadcast_encoder(tokenizer_file, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder()(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                }
            )
            tokens_written += len(ids)

    # Sort before tokenizing: texts are smaller than their token ids, and the sampling pass for range partitioning
    # would otherwise tokenize everything twice.
    sort_key = asc_nulls_last("doc_id")
    texts = docs.select(col("doc_id").cast("bigint"), "text").repartitionByRange(
        sort_key
    )
    texts = texts.withColumns(
        {"text": sanitize_text("text"), "shard": spark_partition_id()}
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.rows.between.memory.checks": min(row_index_stride, 5_000),
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    texts.sortWithinPartitions(sort_key, "text").mapInArrow(
        encode, _TOKENS_SCHEMA
    ).write.options(**orc_options).orc(f"{path}/tokens")

    # The unpartitioned window is cheap because its input has only one row per file.
    shard_sizes = (
        _read_tokens(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    shards = broadcast(spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"))
    tokens = _read_tokens(spark, path).join(shards, "shard")
    return tokens.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""

    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        bounds = itertools.pairwise(
            lengths_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
        )
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(crc32, "bigint")(ids)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
