"""Greedy maximum coverage: iteratively select the site that covers the most uncovered weight."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martflow.functions.sphere import AXES, chord_length
from martflow.functions.vectors import squared_norm
from martflow.operators.inline import inline_table
from martflow.operators.proximity import join_within_distance
from martflow.scratch import settle

SHORTLIST_SIZE = 512
CELLS_PER_RADIUS = 16
MIN_CELL_SIZE_M = 0.1
_WORD_BITS = 64


class SelectedSite(NamedTuple):
    """A selected site and its marginal gain in covered weight."""

    site: int
    gain: int


def greedy_cover(
    places: DataFrame, radius_m: float, max_sites: int, shortlist: int = SHORTLIST_SIZE
) -> list[SelectedSite]:
    """Select up to ``max_sites`` places, each time taking the one with the most uncovered weight within ``radius_m``.

    ``places`` has the columns ``site`` (a unique id), a positive ``weight``, ``x``, ``y`` and ``z``. Ties are broken by
    the smallest id, and the result is identical to rescoring all places before each selection.

    One approximate scoring pass usually yields many selections. It computes an upper bound on each site's gain, and
    the sites with the highest bounds are shortlisted and scored exactly. The best shortlisted site is the best overall
    as long as it beats the highest bound outside the shortlist. The bounds are tightened only if no site does.
    """
    locations = settle(
        places.groupBy(*AXES).agg(
            F.min("site").alias("site"), F.sum("weight").alias("weight")
        )
    )
    uncovered = locations.drop("site")
    max_chord = chord_length(radius_m)
    cell_size_m = radius_m / CELLS_PER_RADIUS
    selected: list[SelectedSite] = []
    while len(selected) < max_sites:
        top_sites = _shortlist_sites(
            uncovered, locations.drop("weight"), radius_m, cell_size_m, shortlist + 1
        )
        if not top_sites:
            break
        candidates = top_sites[:shortlist]
        runner_up = top_sites[shortlist:]
        covered_by, weights = _compute_overlap_regions(uncovered, candidates, radius_m)
        batch = list(
            islice(
                _select_from_shortlist(candidates, runner_up, covered_by, weights),
                max_sites - len(selected),
            )
        )
        selected += [SelectedSite(candidate.site, gain) for candidate, gain in batch]
        if not batch:
            cell_size_m = cell_size_m / 8 if cell_size_m > MIN_CELL_SIZE_M else 0.0
        elif len(selected) < max_sites:
            squared_distances = (
                squared_norm(F.col(axis) - candidate[axis] for axis in AXES)
                for candidate, _ in batch
            )
            uncovered = uncovered.filter(
                F.array_min(F.array(*squared_distances)) > max_chord**2
            )
    return selected


def _shortlist_sites(
    uncovered: DataFrame,
    sites: DataFrame,
    radius_m: float,
    cell_size_m: float,
    limit: int,
) -> list[Row]:
    """Return the top ``limit`` sites and their positions, ranked by ``ceiling``, an upper bound on covered weight.

    Places are snapped to a grid of size ``cell_size_m``, and the radius is padded by more than the snapping error. Each
    site therefore joins a bounded number of cells regardless of density. A cell size of 0 makes the bound exact.
    """
    if cell_size_m:
        snapped_coords = (
            (F.rint(F.col(axis) / cell_size_m) * cell_size_m).alias(axis)
            for axis in AXES
        )
        uncovered = uncovered.groupBy(*snapped_coords).agg(
            F.sum("weight").alias("weight")
        )
    upper_bounds = (
        join_within_distance(
            uncovered,
            sites.withColumns({f"site_{axis}": F.col(axis) for axis in AXES}),
            radius_m + cell_size_m,
        )
        .groupBy("site")
        .agg(
            F.sum("weight").alias("ceiling"),
            *(F.max(f"site_{axis}").alias(axis) for axis in AXES),
        )
    )
    return upper_bounds.orderBy(F.desc("ceiling"), "site").limit(limit).collect()


def _compute_overlap_regions(
    uncovered: DataFrame, candidates: Sequence[Row], radius_m: float
) -> tuple[np.ndarray, np.ndarray]:
    """Group places into regions by the candidates that cover them, and return the coverage matrix and region weights.

    Regardless of the number of places, n circles form fewer than n * n + 2 regions.
    """
    sites = inline_table(
        uncovered.sparkSession,
        [
            (*divmod(i, _WORD_BITS), site.x, site.y, site.z)
            for i, site in enumerate(candidates)
        ],
        "word int, bit int, x double, y double, z double",
    )
    word_columns = [f"word_{i}" for i in range((len(candidates) - 1) // _WORD_BITS + 1)]
    flags = [
        F.when(F.col("word") == i, F.expr("shiftleft(1L, bit)")).otherwise(0)
        for i in range(len(word_columns))
    ]
    regions = (
        join_within_distance(uncovered, sites, radius_m)
        .groupBy(*AXES, "weight")
        .agg(*(F.bit_or(flag).alias(word) for word, flag in zip(word_columns, flags)))
        .groupBy(*word_columns)
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    masks = np.column_stack([regions[word].to_numpy() for word in word_columns]).astype(
        "<i8"
    )
    covered_by = np.unpackbits(
        masks.view(np.uint8), axis=1, count=len(candidates), bitorder="little"
    ).view(bool)
    return covered_by, regions["weight"].to_numpy()


def _select_from_shortlist(
    candidates: Sequence[Row],
    runner_up: Sequence[Row],
    covered_by: np.ndarray,
    weights: np.ndarray,
) -> Iterator[tuple[Row, int]]:
    """Yield shortlisted sites and their gains in greedy order, until a site outside the shortlist could rank higher."""
    while True:
        gains = [int(weights[covered].sum()) for covered in covered_by.T]
        best_index = max(
            range(len(candidates)), key=lambda i: (gains[i], -candidates[i].site)
        )
        best_score = (gains[best_index], -candidates[best_index].site)
        if gains[best_index] == 0 or any(
            best_score < (row.ceiling, -row.site) for row in runner_up
        ):
            return
        yield candidates[best_index], gains[best_index]
        weights = np.where(covered_by[:, best_index], 0, weights)
