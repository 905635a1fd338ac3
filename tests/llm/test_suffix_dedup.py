import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm import queries, suffix_dedup
from martflow.llm.anchors import find_stretches
from martflow.llm.batches import flatten_bytes
from martflow.llm.suffix_dedup import remove_repeats
from martflow.llm.suffix_sort import sort_suffixes
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 1, 97, 97, 98, 255]), max_size=40).map(bytes),
    max_size=6,
)


def remove_repeats_brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            sum(removal_mask),
            len(re.findall(b"\1+", removal_mask)),
            retained_bytes,
        )
    return sort_rows(results[row] for row in rows)


def remove_repeats_with_spark(spark, rows, length):
    return collect_sorted(
        remove_repeats(make_documents_df(spark, rows), length),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept",
    )


@settings(max_examples=300, deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 9))
def test_two_stage_suffix_sort_matches_naive_sort(strings, depth):
    result = sort_suffixes(*flatten_bytes(pa.array(strings, pa.binary())), depth)
    suffixes = list(zip(result.rows, result.starts))
    assert sorted(suffixes) == [
        (row, start)
        for row, text in enumerate(strings)
        for start in range(len(text) - depth + 1)
    ]
    prefixes = [strings[row][start : start + depth] for row, start in suffixes]
    assert prefixes == sorted(prefixes)
    for previous, current, lcp in zip(
        prefixes, prefixes[1:], result.common_prefixes[1:]
    ):
        assert previous[:lcp] == current[:lcp] and (
            lcp == depth or previous[lcp] != current[lcp]
        )


@settings(max_examples=300, deadline=None)
@given(BYTE_STRING_LISTS, st.integers(2, 9))
def test_each_window_belongs_to_one_stretch_and_equal_windows_share_anchor(
    strings, width
):
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    result = find_stretches(data, offsets, width)
    anchors, window_positions = {}, []
    for row, start, stop, anchor, recurs in zip(
        result.rows, result.starts, result.stops, result.anchors, result.recurs
    ):
        windows = [
            data[i : i + width].tobytes() for i in range(start, stop - width + 1)
        ]
        assert recurs or len(set(windows)) == len(windows)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        window_positions += [
            (row, i) for i in np.arange(len(windows)) + start - offsets[row]
        ]
    assert window_positions == [
        (row, i)
        for row, text in enumerate(strings)
        for i in range(len(text) - width + 1)
    ]


def test_suffix_dedup_query_matches_brute_force(spark, source):
    expected = remove_repeats_brute_force(
        collect_sorted(source.read("documents"), "doc_id", "text"), 100
    )
    expected_hashed = [
        (*row, sha256(retained_bytes).hexdigest()) for *row, retained_bytes in expected
    ]
    assert collect_sorted(queries.suffix_dedup(spark, source.path)) == expected_hashed


def test_handles_overlaps_partial_matches_long_texts_and_edge_cases(spark):
    passage = "".join(random.Random(1).choices("abcdef", k=100))
    long_text = generate_text("long", 30_000)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (-5, passage),
            (-5, passage),
            (1, f"<{passage}>"),
            (2, passage[:99]),
            (3, passage[:60]),
            (4, passage[60:]),
        ],
        *[
            (5, "z" * 100),
            (6, "y" * 101),
            (7, "é😀" * 20_000),
            (8, long_text),
            (9, long_text[::-1] + long_text[-150:]),
        ],
        (None, passage),
    ]
    assert remove_repeats_with_spark(spark, rows, 100) == remove_repeats_brute_force(
        rows, 100
    )
    assert remove_repeats_with_spark(spark, [], 100) == []


def test_finds_all_duplicates_when_anchors_span_shards(
    spark, no_broadcast, configure, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_SHARD_STRETCHES", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(2)
    rows = [
        (
            doc_id,
            "".join(rng.choices(["a", "b", "a common line"], k=rng.randint(0, 30))),
        )
        for doc_id in range(400)
    ]
    assert remove_repeats_with_spark(spark, rows, 24) == remove_repeats_brute_force(
        rows, 24
    )
