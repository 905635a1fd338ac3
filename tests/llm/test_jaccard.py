import random
from itertools import combinations

from martflow.llm import linking, queries
from martflow.llm.jaccard import drop_near_duplicates, find_similarity_groups
from tests.helpers import reference_connected_components, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    get_shingles,
)


def groups_by_brute_force(rows, threshold_pct=80, width=5):
    shingles = [get_shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if shingles[i]
        and (100 + threshold_pct) * len(shingles[i] & shingles[j])
        >= threshold_pct * (len(shingles[i]) + len(shingles[j]))
    ]
    group_ids = {}
    for component in reference_connected_components(edges):
        group_ids |= dict.fromkeys(
            component, min({rows[i][0] for i in component} - {None}, default=None)
        )
    return sort_rows(
        (doc_id, len(shingles[i]), group_ids.get(i, doc_id))
        for i, (doc_id, _) in enumerate(rows)
    )


def test_query_matches_brute_force(spark, source):
    rows = collect_sorted(source.read("documents"), "doc_id", "text")
    assert collect_sorted(
        queries.jaccard_groups(spark, source.path)
    ) == groups_by_brute_force(rows)


def test_handles_transitive_matches_exact_threshold_and_edge_cases(spark):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 40_000)
    rows = [
        (100 - step, " ".join(words[8 * step : 8 * step + 104])) for step in range(12)
    ]
    for first_id, n_prefix_words in ((200, 84), (300, 83)):
        full_text = generate_text(first_id, 104)
        rows += [
            (first_id, full_text),
            (first_id + 1, " ".join(full_text.split()[:n_prefix_words])),
        ]
    rows += enumerate(
        ["Two words", "two\n\tWORDS ", "words two", "É", "é", "a " * 5, "a " * 90],
        start=1,
    )
    rows += [
        (8, long_text),
        (-9, replace_words(long_text, range(0, 40_000, 50))),
        (None, long_text),
        *EDGE_CASE_ROWS,
    ]
    expected = groups_by_brute_force(rows)
    assert {(201, 80, 200), (301, 79, 301), (100, 100, 89)} <= set(expected)
    assert (
        collect_sorted(find_similarity_groups(make_documents_df(spark, rows)))
        == expected
    )


def test_dense_random_sets_in_small_blocks_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ENTRIES", 8)
    monkeypatch.setattr(linking, "OPEN_PAIRS_PER_ENTRY", 1)
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(2, 14))))
        for doc_id in range(300)
    ]
    assert collect_sorted(
        find_similarity_groups(make_documents_df(spark, rows), 65, 1)
    ) == groups_by_brute_force(rows, 65, 1)


def test_large_near_duplicate_group_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = linking._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verified", count_and_verify)
    base_text = generate_text("base", 150)
    near_duplicates = [
        (doc_id, replace_words(base_text, [doc_id % 150], doc_id))
        for doc_id in range(1, 2500)
    ]
    unrelated_rows = [
        (-1, generate_text(1, 50)),
        (-1, generate_text(1, 50)),
        (-2, None),
        (-3, ""),
    ]
    docs = make_documents_df(spark, [*near_duplicates, *unrelated_rows])
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(
        docs.filter("doc_id <= 1").distinct()
    )
    assert sum(pair_counts) < 2 * len(near_duplicates)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
