"""Language-independent DOM node features for the main text classifier."""

from __future__ import annotations

import numpy as np

from martflow.llm.html.dom import Forest, Kind

# Text weight multipliers: a discount per boilerplate ancestor, and a bonus inside content or the headline's container.
_BOILERPLATE_DISCOUNT = 0.01
_CONTENT_BONUS = 8.0
# Minimum additional characters for an ancestor of the headline to count as its container (frame), not just a wrapper.
_FRAME_CHARS = 60
_NODES_PER_HEADING = 8


def compute_node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return one array per feature: the structure of each node, its parent and grandparent, and its page position."""
    chars = np.fromiter(
        map(len, map(str.strip, forest.texts)), np.int64, len(forest.texts)
    )
    non_link_chars = np.maximum(chars - forest.link_chars, 0)
    nodes = np.arange(len(chars))
    root = forest.roots[forest.page]
    is_article = forest.kind == Kind.ARTICLE
    is_content = (is_article | (forest.kind == Kind.MAIN) | (forest.is_content > 0)) & (
        forest.is_furniture == 0
    )
    subtree_chars = forest.below(chars)
    subtree_non_link = forest.below(non_link_chars)

    # Find three reference nodes per page: the headline, the frame (its nearest ancestor with enough other text), and
    # the core (the container with the most weighted text).
    headline_scores = _score_headlines(forest, subtree_non_link, is_content)
    headline = _argmax_by_page(forest, headline_scores * len(nodes) + nodes)
    has_headline = forest.below((nodes == headline) & (headline_scores > 0)) > 0
    frame = _argmax_by_page(
        forest,
        forest.depth
        * (
            has_headline
            & (subtree_non_link >= subtree_non_link[headline] + _FRAME_CHARS)
        ),
    )
    in_frame = forest.above(nodes == frame)
    in_content = forest.above(is_content) > 0
    boilerplate_depth = forest.above(forest.is_furniture * ~has_headline)
    weights = _BOILERPLATE_DISCOUNT**boilerplate_depth * _CONTENT_BONUS ** (
        in_frame + in_content
    )
    core = _find_densest_container(forest, non_link_chars * weights)

    structural = {
        "chars": subtree_chars,
        "page_share": subtree_non_link / np.maximum(subtree_non_link[root], 1),
        "sibling_share": subtree_chars / np.maximum(subtree_chars[forest.parent], 1),
        "link_density": (subtree_chars - subtree_non_link)
        / np.maximum(subtree_chars, 1),
        "text_density": subtree_chars / (forest.end - nodes),
        "paragraphs": forest.below(forest.kind == Kind.PARAGRAPH),
        "has_control": forest.below(forest.kind == Kind.CONTROL) > 0,
        "has_content": forest.below(is_content) > 0,
        "has_headline": has_headline,
        "has_core": forest.below(nodes == core) > 0,
        **{
            f"is_{kind.name.lower()}": forest.kind == kind
            for kind in Kind
            if kind <= Kind.TABLE
        },
        **_sibling_statistics(forest, subtree_chars),
    }
    boilerplate_node = np.where(forest.furniture < 0, root, forest.furniture)
    features = {
        "depth": forest.depth,
        "depth_from_core": forest.depth - forest.depth[core],
        "in_core": forest.above(nodes == core),
        "in_frame": in_frame,
        "depth_from_frame": forest.depth - forest.depth[frame],
        "frame_has_core": structural["has_core"][frame],
        "in_article": forest.above(is_article),
        "in_content": in_content,
        "content_shared_with_core": forest.above(is_content & structural["has_core"]),
        "content_short_of_core": forest.above(is_content)[core]
        - forest.above(is_content & structural["has_core"]),
        "furniture_depth": forest.above(forest.is_furniture),
        "furniture_beside_headline": boilerplate_depth,
        "furniture_beside_core": forest.above(
            forest.is_furniture * ~structural["has_core"]
        ),
        "furniture_has_headline": structural["has_headline"][boilerplate_node],
        "furniture_has_content": structural["has_content"][boilerplate_node],
        "furniture_share": structural["page_share"][boilerplate_node],
        "headline_merit": headline_scores[headline],
        "before_headline": (nodes < headline) & (headline_scores[headline] > 0),
        "after_core": nodes >= forest.end[core],
        "core_share": structural["page_share"][core],
    }
    features = {
        name: values.astype(np.float32)
        for name, values in (features | structural).items()
    }
    for prefix, ancestor in (
        ("parent", forest.parent),
        ("grandparent", forest.parent[forest.parent]),
    ):
        features |= {
            f"{prefix}_{name}": features[name][ancestor] for name in structural
        }
    return features


def _argmax_by_page(forest: Forest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node in its page, taking the first on ties."""
    page = forest.page
    best = np.flatnonzero(scores == np.maximum.reduceat(scores, forest.roots)[page])
    return best[np.searchsorted(best, forest.roots)][page]


def _find_densest_container(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """For each node, return the element in its page whose direct blocks contain the most weighted text."""
    parent_is_block = np.isin(
        forest.kind[forest.parent], [Kind.PARAGRAPH, Kind.HEADLINE, Kind.HEADING]
    )
    container = np.where(parent_is_block, forest.parent[forest.parent], forest.parent)
    return _argmax_by_page(forest, np.bincount(container, weights, len(weights)))


def _score_headlines(
    forest: Forest, subtree_non_link: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Score headline candidates: ``h1`` elements and headings whose text appears in the page title.

    Candidates that are link-only or inside boilerplate, such as site logos, score lower.
    """
    is_h1 = forest.kind == Kind.HEADLINE
    in_title = np.zeros(len(subtree_non_link), bool)
    page = forest.page
    titles = [" ".join(title.split()) for title in forest.titles]
    for node in np.flatnonzero(is_h1 | (forest.kind == Kind.HEADING)).tolist():
        words = "".join(
            forest.texts[node : min(forest.end[node], node + _NODES_PER_HEADING)]
        ).split()
        in_title[node] = bool(words) and " ".join(words) in titles[page[node]]
    in_main_area = (forest.furniture < 0) | (
        forest.above(is_content)[forest.furniture] > 0
    )
    return (is_h1 | in_title) * np.sum(
        [is_h1, in_title, subtree_non_link > 0, in_main_area], axis=0
    )


def _sibling_statistics(forest: Forest, chars: np.ndarray) -> dict[str, np.ndarray]:
    n_nodes = len(chars)
    group_ids = np.where(forest.depth > 0, forest.parent, n_nodes + np.arange(n_nodes))
    kind_counts = np.bincount(
        group_ids * len(Kind) + forest.kind, minlength=2 * n_nodes * len(Kind)
    ).reshape(-1, len(Kind))
    n_siblings = np.bincount(group_ids)[group_ids]
    order = np.argsort(group_ids, kind="stable")
    rank, previous_chars, next_chars = np.zeros((3, n_nodes), np.int64)
    rank[order] = np.arange(n_nodes) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    previous_chars[order[1:]], next_chars[order[:-1]] = (
        chars[order[:-1]],
        chars[order[1:]],
    )
    return {
        "siblings": n_siblings,
        "sibling_rank": rank / np.maximum(n_siblings - 1, 1),
        "alike_siblings": kind_counts[group_ids, forest.kind] / n_siblings,
        "paragraph_siblings": kind_counts[group_ids, Kind.PARAGRAPH] / n_siblings,
        "previous_chars": previous_chars * (rank > 0),
        "next_chars": next_chars * (rank < n_siblings - 1),
    }
