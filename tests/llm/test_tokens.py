import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martflow.llm import queries
from martflow.llm.packing import assemble_sequences, pack_documents
from martflow.llm.token_counts import CountCache, count_tokens
from martflow.llm.tokenizer import ID_TYPE, TokenizerFile
from tests.helpers import data_dir, sort_rows, get_physical_plan, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenizer_path,
)

REFERENCE_TOKENIZER = Tokenizer.from_file(tokenizer_path())
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000'a1é.,à日😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data):
    return np.frombuffer(data, ID_TYPE).tolist()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TokenizerFile.load(spark, tokenizer_path())


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, texts):
    assert [
        unpack_token_ids(row)
        for row in encode(pa.array(texts, pa.string())).to_pylist()
    ] == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, tmp_path, name):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        reference_encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        reference_tokenizer = Tokenizer.from_file(path)

        def reference_encode(text):
            return reference_tokenizer.encode(text, add_special_tokens=False).ids

    rows = [
        *EDGE_CASE_ROWS,
        (1, "a <|endoftext|> b </s>"),
        (2, generate_text("long", 30_000)),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        TokenizerFile.load(spark, path),
        CountCache(spark, str(tmp_path)),
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")), False)
        for doc_id, text in rows
    ]
    assert collect_sorted(counts_df) == sort_rows(expected)


def test_only_distinct_cache_misses_are_encoded_and_stored(
    spark, tokenizer, tmp_path, no_broadcast
):
    cache = CountCache(spark, str(tmp_path))
    duplicates = [(doc_id, "a text with many copies") for doc_id in range(3000)]

    def count_cached_rows():
        return pq.read_table(cache.partition(tokenizer)).num_rows

    assert (
        count_tokens(make_documents_df(spark, duplicates), tokenizer, cache)
        .filter("n_tokens = 5")
        .count()
        == 3000
    )
    assert count_cached_rows() == 1
    second_run_df = count_tokens(
        make_documents_df(spark, [duplicates[0], (1, "new"), (1, "new")]),
        tokenizer,
        cache,
    )
    assert collect_sorted(second_run_df, "doc_id", "n_tokens", "was_cached") == [
        (0, 5, True),
        (1, 1, False),
        (1, 1, False),
    ]
    assert count_cached_rows() == 2

    cache.append(tokenizer, spark.createDataFrame(cache.read(tokenizer).toArrow()))
    assert collect_sorted(
        count_tokens(make_documents_df(spark, [(7, "new")]), tokenizer, cache)
    ) == [(7, 3, 1, True)]
    assert count_cached_rows() == 4


def test_tokenizer_version_depends_on_file_contents(spark, tokenizer, tmp_path):
    copy_path = shutil.copy(tokenizer_path(), tmp_path / "copy.json")
    assert TokenizerFile.load(spark, str(copy_path)).version == tokenizer.version
    copy_path.write_text(copy_path.read_text() + " ")
    assert TokenizerFile.load(spark, str(copy_path)).version != tokenizer.version


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, tokenizer, tmp_path):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff b").cast("string").alias("text")
    )
    counts_df = count_tokens(invalid_df, tokenizer, CountCache(spark, str(tmp_path)))
    assert collect_sorted(counts_df, "n_bytes", "n_tokens") == [
        (5, len(library_ids("a \ufffd b")))
    ]


def test_packing_fills_sequences_and_preserves_all_document_tokens(spark, tokenizer):
    rng = random.Random(1)
    lengths = [*rng.choices([1, 20, 300], k=60), 20_000]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, length))
            for doc_id, length in enumerate(lengths)
        ),
    ]
    chunks_df = pack_documents(
        make_documents_df(spark, rows), tokenizer, end_id=50256, length=100
    )
    assert "Exchange" not in get_physical_plan(chunks_df)
    sequences = (
        assemble_sequences(chunks_df, pad_id=7, length=100)
        .orderBy("sequence_id")
        .collect()
    )

    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {100}
    unpacked = []
    for sequence in sequences:
        ids, offset = unpack_token_ids(sequence.ids), 0
        for chunk in sequence.boundaries:
            if chunk.start == 0:
                unpacked.append((chunk.doc_id, []))
            assert (chunk.offset, chunk.doc_id, chunk.start) == (
                offset,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(ids[offset : offset + chunk.length])
            offset += chunk.length
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, [*library_ids(text), 50256]) for doc_id, text in rows
    )


@pytest.mark.parametrize("text, padding", [("a b", [7] * 5), ("a b c", [])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, text, padding
):
    chunks_df = pack_documents(
        make_documents_df(spark, [(1, text)]), tokenizer, end_id=1, length=8
    )
    assert unpack_token_ids(
        assemble_sequences(chunks_df, pad_id=7, length=8).first().ids
    ) == [*library_ids(text), 1, *padding]


def test_packing_query_checksums_token_ids_per_chunk(spark):
    table = pq.read_table(data_dir("sf0.001") / "documents.parquet").to_pydict()
    ids_by_doc = {
        doc_id: np.array([*library_ids(text), 1], "<u4")
        for doc_id, text in zip(table["doc_id"], table["text"])
    }
    chunks = queries.sequence_packing(spark, str(data_dir("sf0.001"))).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.doc_tokens, chunk.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
        )


def test_empty_input_returns_no_counts_or_sequences(spark, tokenizer, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer, CountCache(spark, str(tmp_path))
        ).count()
        == 0
    )
    assert (
        assemble_sequences(
            pack_documents(make_documents_df(spark, []), tokenizer, end_id=1), pad_id=0
        ).count()
        == 0
    )
