"""Training of the extractor's gradient-boosted trees on pages labelled with their main text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.batches import Columns, to_list_column, map_batches
from martflow.llm.documents import text_or_empty
from martflow.llm.html.dom import Forest, Kind, parse_pages
from martflow.llm.html.extraction import page_source
from martflow.llm.html.features import compute_node_features
from martflow.llm.html.layouts import generate_synthetic_pages
from martflow.llm.html.trees import MAX_DEPTH, BoostedTrees, Tree
from martflow.operators.sizing import repartition_evenly
from martflow.scratch import new_scratch_path, settle, materialize_with_metric

STANDARD_PAGES = 5000


def fit_model(
    labelled_pages: DataFrame,
    max_pages: int = 20_000,
    n_trees: int = 60,
    depth: int = 6,
) -> BoostedTrees:
    """Train a model on ``(html, text)`` rows, where ``text`` is the expected output of ``extract_main_text``.

    At most ``max_pages`` pages are sampled by hash. A node is a positive example if its subtree contains main text.
    """
    if depth > MAX_DEPTH:
        raise ValueError(f"depth must be at most {MAX_DEPTH}")
    pages = (
        labelled_pages.select(page_source(), text_or_empty())
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    pages, n_pages = materialize_with_metric(pages)
    if not n_pages:
        raise ValueError("there are no labelled pages")
    examples = settle(
        map_batches(
            repartition_evenly(pages),
            _build_training_examples,
            "label double, features array<float>",
        )
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.8, minInstancesPerNode=20, seed=1
    )
    classifier.setFeatureSubsetStrategy("0.5")
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    return BoostedTrees(
        list(compute_node_features(parse_pages([""]))),
        _export_trees(labelled_pages.sparkSession, model),
    )


def fit_standard_model(spark: SparkSession) -> BoostedTrees:
    """Train the bundled model on synthetic pages. Retrain and save it whenever the features change."""
    return fit_model(generate_synthetic_pages(spark, 0, STANDARD_PAGES))


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    forest = parse_pages(batch["html"].to_pylist())
    feature_matrix = np.column_stack(list(compute_node_features(forest).values()))
    labels = forest.below(_is_main_text(forest, batch["text"].to_pylist())) > 0
    offsets = feature_matrix.shape[1] * np.arange(len(feature_matrix) + 1)
    return {
        "label": labels.astype(float),
        "features": to_list_column(feature_matrix.ravel(), offsets),
    }


def _is_main_text(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Return a mask of the text nodes that belong to the main text.

    A node must match a whole block of the main text. If it shares its block with other text nodes, it only needs to
    match a contiguous sequence of words.
    """
    blocks = [set(text.split("\n")) - {""} for text in main_texts]
    padded_texts = [f" {' '.join(text.split())} " for text in main_texts]
    shares_block = (np.bincount(forest.line)[forest.line] > 1) & (
        forest.kind == Kind.TEXT
    )
    nodes = zip(
        (" ".join(text.split()) for text in forest.texts), forest.page, shares_block
    )
    return np.array(
        [
            f" {text} " in padded_texts[page] if shared else text in blocks[page]
            for text, page, shared in nodes
        ]
    )


def _export_trees(spark: SparkSession, model: GBTClassificationModel) -> list[Tree]:
    """Export the trees via Spark's saved model format, scaling leaves to log-odds (twice Spark's margins)."""
    model_path = new_scratch_path(spark, "model")
    model.save(model_path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }

    def convert_node(tree_id: int, weight: float, node_id: int = 0) -> Tree:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return round(2 * weight * node.prediction, 3)
        branches = (
            convert_node(tree_id, weight, child)
            for child in (node.leftChild, node.rightChild)
        )
        return [
            node.split.featureIndex,
            round(node.split.leftCategoriesOrThreshold[0], 4),
            *branches,
        ]

    return [
        convert_node(tree_id, weight)
        for tree_id, weight in enumerate(model.treeWeights)
    ]
