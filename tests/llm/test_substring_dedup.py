import re
from itertools import combinations, groupby

import numpy as np
import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from martflow.llm.documents import to_keyed_documents
from martflow.llm.paragraphs import BandingConfig, band_keys, repeated_paragraphs
from martflow.llm.substring_dedup import (
    PASSAGE_WORDS,
    remove_repeated_text,
    repeated_passages,
)
from tests.helpers import reference_connected_components, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    get_shingles,
    split_words,
)


def test_lsh_bands_meet_recall_at_threshold_with_few_false_positives():
    bands, rows = BandingConfig().bands_and_rows()
    values = np.random.default_rng(1).integers(-(2**63), 2**63, (4000, 150))

    def collision_rate(shift):
        offsets = 90 * np.arange(len(values) + 1)
        left_keys, right_keys = (
            band_keys(values[:, i : i + 90].ravel(), offsets, bands, rows)
            for i in (0, shift)
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert collision_rate(10) > 0.985 and collision_rate(60) < 0.01


def test_repeated_paragraphs_match_brute_force(spark, source):
    paragraphs, n_words = {}, {}
    for doc_id, text in collect_sorted(source.read("documents"), "doc_id", "text"):
        start = 0
        for line in text.split("\n"):
            if split_words(line):
                paragraphs[doc_id, start], n_words[doc_id, start] = get_shingles(
                    line
                ), len(split_words(line))
            start += len(line.encode()) + 1
    edges = [
        (left, right)
        for (left, left_shingles), (right, right_shingles) in combinations(
            paragraphs.items(), 2
        )
        if 180 * len(left_shingles & right_shingles)
        >= 80 * (len(left_shingles) + len(right_shingles))
    ]
    duplicates = {
        position
        for component in reference_connected_components(edges)
        for position in sorted(component)[1:]
    }
    runs = [
        list(run)
        for (_, is_duplicate), run in groupby(
            paragraphs, lambda pos: (pos[0], pos in duplicates)
        )
        if is_duplicate
    ]
    expected = sorted(
        position
        for run in runs
        if sum(map(n_words.get, run)) >= BandingConfig().min_words
        for position in run
    )
    assert (
        expected
        and collect_sorted(
            repeated_paragraphs(to_keyed_documents(source.read("documents"))),
            "place",
            "start",
        )
        == expected
    )


def test_removes_later_duplicates_at_any_position_and_preserves_other_text(
    spark, no_broadcast
):
    paragraph = generate_text("paragraph", 100)
    passage = generate_text("passage", 50)
    long_text = generate_text("long", 40_000)
    unique = [generate_text(i, 80) for i in range(12)]
    before_and_after = {
        1: (f"{paragraph}\nshort line\n{unique[0]} {passage} {unique[1]}",) * 2,
        2: (
            f"{unique[2]}\n{replace_words(paragraph, [30, 60])}\nshort line",
            f"{unique[2]}\n",
        ),
        3: (replace_words(paragraph, [30, 60, 10, 80]), ""),
        4: (replace_words(paragraph, range(0, 100, 10), "far"),) * 2,
        5: (
            f"{unique[3]} {passage.replace(' ', chr(10), 3)} {unique[4]}",
            f"{unique[3]}  {unique[4]}",
        ),
        6: (f"{unique[5]} {passage.rsplit(' ', 1)[0]} {unique[6]}",) * 2,
        7: (f"{unique[7]}\n{unique[7]}\n", f"{unique[7]}\n"),
        8: (f"{long_text} {passage}", f"{long_text} "),
        9: (f"{unique[8]}\nshort line\n{unique[9]}",) * 2,
        10: (
            f"{unique[10]}\n{replace_words(paragraph, [30, 60])}\nnew line",
            f"{unique[10]}\nnew line",
        ),
        **dict.fromkeys(range(100, 1500), (paragraph, "")),
    }
    rows = [(doc_id, *texts) for doc_id, texts in before_and_after.items()] + [
        (*row, row[1]) for row in EDGE_CASE_ROWS
    ]
    rows += rows[:2]
    cleaned_df = remove_repeated_text(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    sizes = [
        (doc_id, after or "", len((before or "").encode()))
        for doc_id, before, after in rows
    ]
    expected = sort_rows(
        (doc_id, after, size, size - len(after.encode()))
        for doc_id, after, size in sizes
    )
    assert (
        collect_sorted(cleaned_df, "doc_id", "text", "n_bytes", "n_removed") == expected
    )


def test_fully_removes_duplicate_passage_with_mixed_line_lengths(spark):
    lines = [
        generate_text(("line", i), size)
        for i, size in enumerate([6, 16, 70, 23, 1, 6, 10, 9])
    ]
    passage = "\n".join(lines)
    prefix = generate_text("before", 10)
    suffix = generate_text("after", 10)
    docs_df = make_documents_df(
        spark,
        [(1, passage), (2, passage), (2, passage), (3, f"{prefix} {passage} {suffix}")],
    )
    cleaned_df = remove_repeated_text(docs_df)
    size = len(passage.encode())
    expected = [
        (1, passage, 0),
        (2, "", size),
        (2, "", size),
        (3, f"{prefix}  {suffix}", size),
    ]
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_removed") == expected
    for paragraph_bytes, passage_bytes in collect_sorted(
        cleaned_df.filter("doc_id > 1"), "n_paragraph_bytes", "n_passage_bytes"
    ):
        assert (
            len(lines[2].encode()) < paragraph_bytes <= size
            and paragraph_bytes + passage_bytes == size
        )


def test_removes_consecutive_short_duplicate_lines_totaling_min_words(spark):
    lines = [generate_text(("verse", i), 5 if i < 5 else 20) for i in range(10)]
    before_and_after = {
        1: ("\n".join([*lines, "four words stand here"]),) * 2,
        2: ("\n".join(reversed(lines)), ""),
        3: ("\n".join(replace_words(line, [19], line) for line in lines[5:]), ""),
        4: ("\n\n".join(lines[:5]), "\n" * 4),
        5: (f"{lines[5]}\nfour words stand here",) * 2,
        6: (f"{lines[5]}\nown\n{lines[6]}",) * 2,
    }
    rows = 2 * [(doc_id, *texts) for doc_id, texts in before_and_after.items()]
    cleaned_df = remove_repeated_text(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    assert collect_sorted(cleaned_df, "doc_id", "text") == sort_rows(
        (doc_id, after) for doc_id, _, after in rows
    )


def covered_bytes(spans_df):
    ranges = collect_sorted(spans_df, "place", "start", "stop")
    return {
        (doc_id, offset)
        for doc_id, start, stop in ranges
        for offset in range(start, stop)
    }


def test_duplicate_text_does_not_write_one_row_per_window(spark, monkeypatch):
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        written_row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    text = generate_text("copied", 5000)
    spans_df = repeated_passages(
        to_keyed_documents(make_documents_df(spark, [(1, text), (2, text)])),
        PASSAGE_WORDS,
    )
    assert covered_bytes(spans_df) == {
        (2, offset) for offset in range(len(text.encode()))
    }
    assert max(written_row_counts) < 1000


@pytest.mark.parametrize("width", [3, PASSAGE_WORDS])
def test_repeated_passages_match_brute_force(spark, no_broadcast, width):
    common = generate_text("common", 60)
    rare = generate_text("rare", 200)
    prefix = generate_text("refrain", round(0.4 * width))
    # The repeated prefix produces long single-anchor stretches where only the two ends duplicate earlier text.
    segment_groups = [
        [f"{prefix} {generate_text((i, j), 1)}" for j in range(12)] for i in range(40)
    ]
    texts = [
        f"{generate_text(i % 200, 9)} {common} {generate_text(-i, 4)}"
        for i in range(600)
    ]
    texts += [
        rare,
        replace_words(rare, [70, 125]).title(),
        rare.replace(" ", " \n"),
        "la " * 400,
        "la di " * 200,
    ]
    texts += [
        " ".join(part)
        for segments in segment_groups
        for part in (segments[:3], segments[4:7], segments[9:], segments)
    ]
    seen, expected = set(), set()
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(rb"\S+", text.encode().lower()))
        for window in (words[i : i + width] for i in range(len(words) - width + 1)):
            if (ngram := tuple(word[0] for word in window)) in seen:
                expected.update(
                    (doc_id, offset)
                    for offset in range(window[0].start(), window[-1].end())
                )
            seen.add(ngram)
    rows = list(enumerate(texts))
    assert (
        covered_bytes(
            repeated_passages(
                to_keyed_documents(make_documents_df(spark, rows + rows[::100])), width
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_text(make_documents_df(spark, [])).count() == 0
