"""Tests for token encoding, token files and sequence packing, checked against tokenizing each full text directly."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.bin_packing import best_fit_decreasing, improve_by_exchanges
from skyledger.llm.inputs import get_word_tokenizer_path
from skyledger.llm.packing import assemble_sequences, tokenize_and_chunk, pack
from skyledger.llm.token_files import read_token_files, write_token_files
from skyledger.llm.tokens import Encoder
from skyledger.llm.words import WordCache, hash_words
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import generate_text, stored_rows, table
from tests.rows import session_settings

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u2003~'sS1é.İΣ😀\u0301\x00",
    "<|endoftext|>",
    "word",
    "'ll",
]


def encode_documents(data_dir, end_id):
    tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    rows = sorted(
        stored_rows(data_dir, "documents"),
        key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""),
    )
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def validated_sequence_lengths(packed_df):
    """Assert that the chunks in each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_arbitrary_text(name):
    tokenizer_json = (
        Path(get_word_tokenizer_path()).with_name(name).read_text(encoding="utf-8")
    )
    encoder = Encoder(tokenizer_json, end_id=7)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def check_encoding(texts):
        ids, offsets = encoder(pa.array(texts))
        for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
            assert ids[start:end].tolist() == [
                *tokenizer.encode(text, add_special_tokens=False).ids,
                7,
            ]

    check_encoding()


def test_word_hashes_use_every_byte_and_are_independent_of_batching():
    words = [
        "",
        "\0",
        "\0\0",
        "a",
        "a\0",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "é" * 300,
    ]
    batch_hashes = hash_words(pa.array(["other", *words])[1:]).tolist()
    assert batch_hashes == [hash_words(pa.array([word]))[0] for word in words]
    assert len(set(batch_hashes)) == len(words)


def test_word_cache_returns_correct_values_when_full():
    computed_words = []
    cache = WordCache(
        lambda words: computed_words.extend(words.to_pylist()) or words, capacity=3
    )
    for words in (["a", "b"], ["c", "b", "a"], ["c"]):
        assert cache(pa.array(words)).to_pylist() == words
    assert Counter(computed_words) == {"": 1, "a": 1, "b": 1, "c": 2}


def test_token_files_contain_every_document_in_order(
    spark, corpus_dir, many_partitions
):
    expected, start = [], 0
    for doc_id, ids in encode_documents(corpus_dir, end_id=2):
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, corpus_dir), expected)


def test_orc_stripes_support_parallel_reads_and_doc_id_predicate_pushdown(
    spark, tmp_path
):
    rng = random.Random(2)
    path = str(tmp_path / "corpus")
    docs_df = table(
        spark, "documents", [(2 * i, generate_text(rng, 30)) for i in range(8_000)]
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df, path, get_word_tokenizer_path(), end_id=2, stripe_bytes=2**16
        )
    (orc_path,) = Path(path, "tokens").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 3

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID is absent but within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(5_000) <= 1_000 and count_scanned_rows(5_001) == 0
    assert "EqualTo(doc_id,5000)" in get_physical_plan(
        read_token_files(spark, path).filter("doc_id = 5000")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(2**16)}):
        assert (
            read_token_files(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 3
        )


def test_packing_covers_every_document_with_minimum_sequence_count(spark, corpus_dir):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in encode_documents(corpus_dir, end_id=0)
        for start in range(0, len(ids), 2048)
    ]
    packed_df = queries.packed_pieces(spark, corpus_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = validated_sequence_lengths(packed_df)
    assert max(sequence_lengths, default=0) <= 2048 and len(sequence_lengths) == -(
        -sum(sequence_lengths) // 2048
    )


def test_exchanges_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert sorted(
        map(sorted, improve_by_exchanges(best_fit_decreasing(lengths, 10), 10))
    ) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.parametrize(
    ("shortest", "longest", "closed"), [(200, 700, 0.8), (400, 1000, 0.3)]
)
def test_exchanges_narrow_gap_between_best_fit_and_lower_bound(
    shortest, longest, closed
):
    rng = random.Random(3)
    lengths = [rng.randint(shortest, longest) for _ in range(3_000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert len(initial_bins) - len(
        improve_by_exchanges(initial_bins, 2048)
    ) >= closed * (len(initial_bins) - sum(lengths) / 2048)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_exchanges_preserve_items_and_never_decrease_sum_of_squared_loads(lengths):
    initial_bins = [[length] for length in lengths]
    bins = improve_by_exchanges(initial_bins, 30)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(0 < sum(bin_items) <= 30 for bin_items in bins)
    assert sum(sum(bin_items) ** 2 for bin_items in bins) >= sum(
        length**2 for length in lengths
    )


def test_duplicate_rows_are_distributed_across_pools_and_reassembled(spark):
    docs_df = table(
        spark,
        "documents",
        [(1, "one two three")] * 300 + [(2, generate_text(random.Random(4), 40))],
    )
    packed_df = pack(
        tokenize_and_chunk(docs_df, get_word_tokenizer_path(), 16, end_id=0),
        16,
        pool_pieces=50,
    )
    assert (
        max(Counter(row.sequence_id >> 32 for row in packed_df.collect()).values())
        < 100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
        assert chunk.offset in sequences[chunk.sequence_id].offsets


def test_pack_rejects_oversized_chunk(spark):
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack(spark.range(5, 10).toDF("length"), 8).collect()
