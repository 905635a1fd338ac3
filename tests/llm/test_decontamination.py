import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martflow.llm import queries
from martflow.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    contamination_report,
    drop_contaminated,
    find_copies,
    smith_waterman,
)
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text("item", 40)


def make_benchmark_df(spark, *rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", *rows))


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=20)
)
def test_smith_waterman_matches_full_scoring_matrix(item, passage):
    matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = matrix[i, j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            matrix[i + 1, j + 1] = max(
                0, diagonal_score, matrix[i, j + 1] + GAP, matrix[i + 1, j] + GAP
            )
    score, item_stop, passage_stop = smith_waterman(np.array(item), np.array(passage))
    assert score == matrix.max() == matrix[item_stop, passage_stop]


def test_flags_edited_copies_but_not_shared_phrases(spark):
    words = BENCHMARK_TEXT.split()
    copies = [
        BENCHMARK_TEXT,
        "“" + BENCHMARK_TEXT.upper().replace(" ", ",\u00a0") + "”",
        replace_words(BENCHMARK_TEXT, range(3, 40, 4)),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(word if i % 4 else f"{word} indeed" for i, word in enumerate(words)),
        " ".join(words[20:] + words[:20]),
        "just five words long here",
    ]
    clean_texts = [
        " ".join(words[:6]),
        " ".join(sorted(words)),
        "just five words",
        "hi",
    ]
    rows = [
        (n, f"{generate_text(n, 200)} {text} {generate_text(-n, 200)}")
        for n, text in enumerate([*copies, *clean_texts], start=1)
    ]
    benchmark = make_benchmark_df(
        spark,
        (1, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (None, "Just five words long here."),
        (3, "hi"),
        (4, None),
    )
    report = contamination_report(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), benchmark
    )
    expected = [
        (doc_id, doc_id in range(1, len(copies) + 1))
        for doc_id, _ in [*rows, *EDGE_CASE_ROWS]
    ]
    assert collect_sorted(report, "doc_id", "contaminated") == sort_rows(expected)
    assert (
        collect_sorted(
            report.filter("doc_id <= 2"), "n_items", "item_ids", "similarity"
        )
        == [(1, [1], 1.0)] * 2
    )


def test_locates_copies_at_start_and_end_of_long_document(spark):
    second_item = generate_text("other", 30)
    docs = make_documents_df(
        spark,
        [
            (
                1,
                f"{second_item} {generate_text(1, 100_000)} {BENCHMARK_TEXT} {generate_text(2, 3)}",
            )
        ],
    )
    matches = find_copies(
        docs, make_benchmark_df(spark, (1, BENCHMARK_TEXT), (2, second_item))
    )
    assert collect_sorted(matches, "item_id", "start_word", "stop_word") == [
        (1, 100_030, 100_070),
        (2, 0, 30),
    ]


def test_drops_all_documents_containing_high_frequency_item(spark, no_broadcast):
    docs = make_documents_df(
        spark,
        [
            (
                doc_id,
                f"{generate_text(doc_id, 9)} {BENCHMARK_TEXT if doc_id % 3 else ''}",
            )
            for doc_id in range(2400)
        ],
    )
    clean_docs = drop_contaminated(docs, make_benchmark_df(spark, (1, BENCHMARK_TEXT)))
    assert collect_sorted(clean_docs) == collect_sorted(docs.filter("doc_id % 3 = 0"))


@pytest.mark.parametrize("n_items", [9, 600])
def test_shared_passage_matches_every_item_containing_it(spark, no_broadcast, n_items):
    benchmark = make_benchmark_df(
        spark,
        *(
            (n, f"{BENCHMARK_TEXT} {generate_text(('question', n), 15)}")
            for n in range(n_items)
        ),
    )
    docs = make_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 50)} {BENCHMARK_TEXT} {generate_text(2, 50)}"),
            (2, BENCHMARK_TEXT),
            (3, generate_text(3, 100)),
        ],
    )
    all_item_ids = list(range(n_items))
    expected = [
        (1, all_item_ids, 40 * MATCH),
        (2, all_item_ids, 40 * MATCH),
        (3, [], 0),
    ]
    assert (
        collect_sorted(
            contamination_report(docs, benchmark), "doc_id", "item_ids", "score"
        )
        == expected
    )
    assert collect_sorted(drop_contaminated(docs, benchmark), "doc_id") == [(3,)]


def test_query_flags_every_document_with_verbatim_item(spark, source):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        normalize(text) for (text,) in collect_sorted(source.read("benchmark"), "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in collect_sorted(source.read("documents"), "doc_id", "text")
    }
    verbatim_matches = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    report = queries.benchmark_contamination(spark, source.path)
    assert (
        verbatim_matches
        and collect_sorted(report.filter("similarity = 1"), "doc_id")
        == verbatim_matches
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, (1, BENCHMARK_TEXT))
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, BENCHMARK_TEXT)]), make_benchmark_df(spark)
        ).count()
        == 1
    )
