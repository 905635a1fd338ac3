"""Vectorized batch inference inside a task for gradient-boosted trees trained with Spark ML."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np

# A tree is either a leaf's log-odds or [feature index, threshold, left subtree (<=), right subtree (>)].
Tree = float | list
MAX_DEPTH = 8

_STANDARD_MODEL = Path(__file__).with_name("standard_model.json")


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of decision trees over named features, each at most ``MAX_DEPTH`` levels deep."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def load(cls, path: str | Path = _STANDARD_MODEL) -> BoostedTrees:
        """Load a saved model. Defaults to the bundled model produced by ``training.fit_standard_model``."""
        return cls(**json.loads(Path(path).read_text("utf-8")))

    def save(self, path: str | Path) -> None:
        """Write the model as JSON, one tree per line."""
        trees = ",\n".join(
            json.dumps(tree, separators=(",", ":")) for tree in self.trees
        )
        Path(path).write_text(
            f'{{"features": {json.dumps(self.features)},\n"trees": [\n{trees}\n]}}\n',
            "utf-8",
        )

    def log_odds(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        """Predict the log-odds that each node's subtree contains main text."""
        columns = [features[name] for name in self.features]
        total = np.zeros(len(columns[0]))
        for tree in self.trees:
            leaf_values: list[float] = []
            leaf_indices = _compute_leaf_indices(tree, columns, leaf_values)
            total += np.array(leaf_values).take(leaf_indices)
        return total


def _compute_leaf_indices(
    tree: Tree, columns: Sequence[np.ndarray], leaf_values: list[float]
) -> np.ndarray:
    """Append the tree's leaves to ``leaf_values`` and return each row's index into that list.

    Evaluating every split for all rows with uint8 arithmetic is faster than traversing the tree row by row.
    """
    if not isinstance(tree, list):
        leaf_values.append(tree)
        return np.uint8(len(leaf_values) - 1)
    feature, threshold, *branches = tree
    left, right = (
        _compute_leaf_indices(branch, columns, leaf_values) for branch in branches
    )
    return left + (columns[feature] > threshold).view(np.uint8) * (right - left)
