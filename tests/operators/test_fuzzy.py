import itertools
import random
import string

import pytest

from martflow.operators import fuzzy
from martflow.operators.aggregation import union_by_name
from martflow.operators.fuzzy import (
    MAX_SHORT_NAME_LENGTH,
    generate_candidate_pairs,
    find_nearest_names,
)
from tests.helpers import make_df, collect_sorted

ALPHABET = "ABÉ 🛒"


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def misspell(rng, name, n_edits):
    for _ in range(n_edits):
        index = rng.randint(0, len(name))
        name = (
            name[:index]
            + rng.choice(["", *ALPHABET])
            + name[index + rng.randint(0, 1) :]
        )
    return name


@pytest.mark.parametrize(
    "opening_crowd, crowd",
    [(fuzzy.OPENING_CROWD, fuzzy.CROWD), (30, fuzzy.CROWD), (0, fuzzy.CROWD), (0, 0)],
    ids=["by openings", "partly by openings", "cut once", "cut again and again"],
)
def test_nearest_names_match_brute_force(spark, monkeypatch, opening_crowd, crowd):
    monkeypatch.setattr(fuzzy, "OPENING_CROWD", opening_crowd)
    monkeypatch.setattr(fuzzy, "CROWD", crowd)
    rng = random.Random(4)
    lengths = [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
        6,
        9,
        *range(MAX_SHORT_NAME_LENGTH - 3, MAX_SHORT_NAME_LENGTH + 4),
        150,
    ]
    names = {"".join(rng.choices(ALPHABET, k=length)) for length in lengths}
    spellings = {
        misspell(rng, name, n_edits)
        for name in sorted(names)
        for n_edits in (0, 1, 2, 2, 2, 2, 3, 4)
    }
    spellings |= {
        variant
        for name in names
        for variant in (name[2:], name[:-2], f"AB{name}", f"A{name}B")
    }

    expected = []
    for spelling in spellings:
        candidates = [
            (edit_distance(spelling, name), name)
            for name in names
            if abs(len(name) - len(spelling)) <= 2
        ]
        distance, name = min(candidates, default=(3, None))
        if distance <= 2:
            expected.append((spelling, name, distance))

    matches_df = find_nearest_names(
        make_df(spark, "spelling string", *zip(spellings)),
        make_df(spark, "name string", *zip(names)),
    )
    assert collect_sorted(matches_df) == sorted(expected)
    assert 0 < len(expected) < len(spellings)


@pytest.mark.parametrize(
    "prefix, own_length",
    [("KECAMATAN ADMINISTRATIF", 32), ("", 2)],
    ids=["long", "tiny"],
)
def test_candidate_pairs_grow_linearly_when_all_names_share_signature(
    spark, no_broadcast, prefix, own_length
):
    rng = random.Random(5)
    letters = [chr(code) for code in range(0x4E00, 0x9000)]
    spellings_df, names_df = (
        make_df(
            spark,
            f"{column} string",
            *(
                (prefix + "".join(rng.choices(letters, k=own_length)),)
                for _ in range(2000)
            ),
        )
        for column in ("spelling", "name")
    )
    assert (
        union_by_name(generate_candidate_pairs(spellings_df, names_df)).count()
        <= 3 * 2000
    )


def test_names_with_distinct_prefixes_need_few_signatures(spark, monkeypatch):
    variant_dfs = []
    original_deletions = fuzzy._deletions

    def record_deletions(texts_df):
        variant_dfs.append(original_deletions(texts_df))
        return variant_dfs[-1]

    monkeypatch.setattr(fuzzy, "_deletions", record_deletions)
    rng = random.Random(6)
    names = ["".join(rng.choices(string.ascii_uppercase, k=30)) for _ in range(100)]
    spellings_df = make_df(
        spark,
        "spelling string",
        *((spelling,) for name in names for spelling in (name, name[2:])),
    )
    matches_df = find_nearest_names(
        spellings_df, make_df(spark, "name string", *zip(names))
    )
    assert collect_sorted(matches_df) == sorted(
        (name[n_edits:], name, n_edits) for name in names for n_edits in (0, 2)
    )
    assert max(df.count() for df in variant_dfs) <= 40 * 2 * len(names)


def test_matches_edits_at_any_position_within_or_after_prefix(spark, monkeypatch):
    def generate_edit_variants(text):
        edits = itertools.product(range(len(text) + 1), ("", "?"), (0, 1))
        return {
            text[:i] + inserted + text[i + n_deleted :]
            for i, inserted, n_deleted in edits
        }

    monkeypatch.setattr(fuzzy, "OPENING_CROWD", 10**6)
    names = [
        "".join(chr(0x4E00 + 16 * length + i) for i in range(length))
        for length in range(4, 12)
    ]
    close_pairs = {
        (spelling, name)
        for name in names
        for variant in generate_edit_variants(name)
        for spelling in generate_edit_variants(variant)
    }
    pairs_df = make_df(spark, "spelling string, name string", *close_pairs)
    matches_df = find_nearest_names(
        pairs_df.select("spelling"), pairs_df.select("name")
    )
    assert collect_sorted(matches_df) == sorted(
        (spelling, name, edit_distance(spelling, name))
        for spelling, name in close_pairs
    )


def test_ignores_nulls_and_deduplicates_inputs(spark):
    spellings_df = make_df(
        spark, "spelling string", *zip([None, "", "A", "GUBENG", "GUBEN", "ZZZ"] * 2)
    )
    names_df = make_df(spark, "name string", *zip([None, "", "GUBENG", "GUBENA"] * 2))
    expected = [
        ("", "", 0),
        ("A", "", 1),
        ("GUBEN", "GUBENA", 1),
        ("GUBENG", "GUBENG", 0),
    ]
    assert collect_sorted(find_nearest_names(spellings_df, names_df)) == expected
    assert (
        collect_sorted(find_nearest_names(spellings_df, names_df.limit(0)))
        == collect_sorted(find_nearest_names(spellings_df.limit(0), names_df))
        == []
    )
