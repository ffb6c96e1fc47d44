"""Tests that each pipeline stage is applied and clean documents are retained. The insult and credential are fake."""

import random
import zlib

import corpus_pipeline
from skyledger.llm.inputs import get_word_tokenizer_path
from skyledger.llm.packing import assemble_sequences, tokenize_and_chunk
from skyledger.session import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import generate_text, stored_rows, table, write_tables


def test_each_stage_removes_its_target_content(spark, tmp_path):
    rng = random.Random(21)
    item_text, texts = generate_text(rng, 25), {
        doc_id: generate_text(rng, 150) for doc_id in range(200)
    }
    toxic_ids = set(range(0, 200, 4))
    texts |= {doc_id: f"{texts[doc_id]} you gruntwit." for doc_id in toxic_ids}
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        202: f"{generate_text(rng, 2_000)} {item_text}",
        203: None,
        204: "",
    }
    texts |= {205: "ba ko password=q8ZrT2mXv7 ri"}
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(160)]
    input_dir = write_tables(
        tmp_path,
        {
            "documents": list(texts.items()),
            "labels": labels,
            "benchmark": [(0, item_text)],
        },
    )

    docs_df = source_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {200, 201}, {202}, set()], strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, input_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == source_df.dtypes
        assert sorted(collect_rows(docs_df.select("doc_id"))) == [
            (doc_id,) for doc_id in sorted(texts)
        ]
    assert dict(collect_rows(docs_df.select("doc_id", "text"))) == texts | {
        205: "ba ko password=[REDACTED] ri"
    }
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    } == set(texts)


def test_redacted_sequences_can_be_assembled_from_output_alone(spark, tmp_path):
    rng = random.Random(25)
    clean_rows = [
        (0, generate_text(rng, 3_000)),
        (1, generate_text(rng, 40)),
        (2, None),
    ]
    # The password is a fake test value.
    input_dir = write_tables(
        tmp_path, {"documents": [*clean_rows, (3, "ba password=q8ZrT2mXv7 ri")]}
    )
    redacted_df = table(
        spark, "documents", [*clean_rows, (3, "ba password=[REDACTED] ri")]
    )
    expected = {
        (row.doc_id, row.piece): row.ids
        for row in tokenize_and_chunk(
            redacted_df, get_word_tokenizer_path(), 2048, 0
        ).collect()
    }

    packed_df = corpus_pipeline.run(spark, input_dir)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))
    for chunk in packed_df.collect():
        ids = sequences[chunk.sequence_id][
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert (
            ids == expected.pop((chunk.doc_id, chunk.piece))
            and zlib.crc32(ids) == chunk.ids_crc32
        )
    assert not expected


def test_end_to_end_run_packs_most_documents(spark, corpus_dir):
    source_ids = {doc_id for doc_id, _ in stored_rows(corpus_dir, "documents")}
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    packed_ids = {chunk.doc_id for chunk in chunks}
    assert packed_ids <= source_ids and len(packed_ids) >= len(source_ids) / 2
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)
