"""Main text extraction from HTML pages."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    ranges_to_mask,
    map_batches,
)
from martflow.llm.documents import repartition_if_small, text_or_empty
from martflow.llm.html.dom import Forest, Kind, parse_pages
from martflow.llm.html.features import compute_node_features
from martflow.llm.html.trees import BoostedTrees


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Extract the main text from each page's full ``html`` and return ``(page_id, url, text)``.

    Every input row produces one output row, including duplicates. Other input columns are ignored.

    Boilerplate (menus, headers, footers, sidebars, notices, ads, forms, scripts and comments) is removed. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines in
    document order. A ``br`` also ends a block. Null pages and pages without an article yield an empty string.
    Extraction runs map-side and needs no shuffle.
    """
    classifier = model or BoostedTrees.load()

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        forest = parse_pages(batch["html"].to_pylist())
        keep_mask = decode(forest, classifier.log_odds(compute_node_features(forest)))
        return passthrough_columns(batch, ["page_id", "url"]) | {
            "text": collect_page_texts(forest, keep_mask)
        }

    source = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), page_source()
    )
    return map_batches(
        repartition_if_small(source),
        extract_batch,
        "page_id long, url string, text string",
    )


def page_source() -> Column:
    """Return the ``html`` column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(text_or_empty("html")).alias("html")


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely mask of nodes to keep, given that a node can only be kept if its parent is.

    Scores are accumulated bottom-up: a node's score is its own log-odds plus the positive scores of its children. A
    low-confidence wrapper is therefore kept if it contains high-confidence paragraphs, while a low-confidence
    paragraph is dropped along with its enclosing sidebar.
    """
    scores = log_odds.tolist()
    parents = forest.parent.tolist()
    for node in range(len(scores) - 1, -1, -1):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    pruned_nodes = np.flatnonzero(np.array(scores) <= 0)
    return ~ranges_to_mask(pruned_nodes, forest.end[pruned_nodes], len(scores))


def collect_page_texts(forest: Forest, keep_mask: np.ndarray) -> list[str]:
    """Concatenate the text nodes selected by ``keep_mask`` into one string per page."""
    blocks: list[list[str]] = [[] for _ in forest.roots]
    text_nodes = np.flatnonzero(keep_mask & (forest.kind == Kind.TEXT))
    positions = zip(
        forest.page[text_nodes].tolist(),
        forest.line[text_nodes].tolist(),
        text_nodes.tolist(),
    )
    for (page, _), block in groupby(positions, key=lambda position: position[:2]):
        blocks[page].append(
            " ".join("".join(forest.texts[node] for *_, node in block).split())
        )
    return ["\n".join(page) for page in blocks]
