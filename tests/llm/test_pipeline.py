import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martflow.llm.settings import END_ID
from martflow.scratch import settle
from tests.helpers import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
    tokenizer_path,
)

ITEM = generate_text("item", 30)
ORIGINAL = generate_text("original", 200)
CLEAN = generate_text("clean", 3000)
# Fictitious address used only for testing.
EMAIL_ADDRESS = "ana.7@mail.example.com"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, CLEAN),
    (1, CLEAN),
    (2, ORIGINAL.replace(" ", "### ")),
    (3, ORIGINAL),
    (4, ORIGINAL),
    (5, replace_words(ORIGINAL, [50, 100])),
    (6, f"{generate_text(6, 50)} {replace_words(ITEM, [9, 19])}"),
    (None, f"{generate_text(7, 50)} {EMAIL_ADDRESS}"),
]


@pytest.fixture
def folder(tmp_path):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": doc_id and f"site{doc_id}",
            "n_chars": len(text or ""),
            **extra_columns,
        }
        for doc_id, text in [
            *ROWS,
            *((i, generate_text(i, 40)) for i in range(100, 130)),
        ]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_document_schema(
    spark, folder, monkeypatch
):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df: stage_outputs.append(settle(df)) or stage_outputs[-1],
    )
    packed_df = corpus_pipeline.run(spark, folder)

    assert all(
        docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for docs in stage_outputs[:-1]
    )
    doc_ids_by_stage = [
        [doc_id for (doc_id,) in collect_sorted(docs, "doc_id")]
        for docs in stage_outputs[:-1]
    ]
    filler_ids = list(range(100, 130))
    assert doc_ids_by_stage == [
        [None, *ids, *filler_ids]
        for ids in ([1, 1, 3, 4, 5, 6], [1, 3, 6], [1, 3], [1, 3])
    ]

    def decode_document(doc_id):
        chunks = collect_sorted(
            packed_df.filter(packed_df.doc_id.eqNullSafe(doc_id)), "start", "ids"
        )
        *token_ids, last_token_id = memoryview(
            b"".join(token_bytes for _, token_bytes in chunks)
        ).cast("I")
        assert last_token_id == END_ID
        return Tokenizer.from_file(tokenizer_path()).decode(token_ids)

    assert decode_document(1) == CLEAN
    assert (
        decode_document(None).startswith(generate_text(7, 50))
        and "@" in decode_document(None)
        and EMAIL_ADDRESS not in decode_document(None)
    )


def test_empty_corpus_produces_no_sequences(spark, folder):
    pq.write_table(
        pq.read_table(f"{folder}/documents.parquet").slice(0, 0),
        f"{folder}/documents.parquet",
    )
    assert corpus_pipeline.run(spark, folder).count() == 0
