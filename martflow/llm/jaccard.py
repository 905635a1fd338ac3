"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.batches import (
    Columns,
    passthrough_columns,
    flatten_bytes,
    to_list_column,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from martflow.llm.documents import (
    KEY,
    KEY_FIELDS,
    repartition_if_small,
    to_keyed_documents,
    to_keyed_rows,
    prefilter_documents,
    deduplicate_by_key,
)
from martflow.llm.linking import (
    DIGEST_FIELDS,
    SET_FIELDS,
    bitmap_bit,
    bitmap_words,
    group_exact_duplicates,
    link_similar,
    with_representatives,
)
from martflow.llm.words import SHINGLE_WORDS, compute_digests, compute_shingle_sets
from martflow.operators.joins import materialize_totals
from martflow.scratch import settle, settled_step

SIMILARITY_PERCENT = 80


def find_similarity_groups(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest id.

    A document's shingle set contains its distinct ``width``-word windows, with ASCII letters lowercased. Shorter texts
    produce a single shingle, and texts without words match nothing. Two documents are linked if ``100 * intersection
    >= percent * union``. All candidate filters are lossless; shingles are compared by their 64-bit hashes. See
    ``martflow.llm.documents`` for how edge-case rows are handled.
    """
    return _group_documents(docs, percent, width).select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = SIMILARITY_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the first document of each group from ``find_similarity_groups``, unchanged.

    If that document has duplicate rows, only one is kept.
    """
    is_representative = F.struct(*KEY) == F.col("leader").dropFields("doc_id")
    duplicate_keys = settle(
        _group_documents(docs, percent, width).filter(~is_representative).select(*KEY)
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return deduplicate_by_key(
        to_keyed_rows(docs).join(duplicate_keys, KEY, "left_anti"), tiebreaker
    ).select("row.*")


@settled_step
def _group_documents(docs: DataFrame, percent: int, width: int) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    documents = to_keyed_documents(docs)
    sketches = settle(_sketch_shingle_sets(documents, percent, width))
    exact_groups = group_exact_duplicates(
        sketches, [*KEY, "doc_id"], "needed", "lowest"
    )
    sets = settle(
        _build_shingle_sets(documents, _find_candidate_nodes(exact_groups.table), width)
    )
    labels = link_similar(_build_tile_entries(sets, percent), sets, percent)
    return with_representatives(
        sketches.drop("needed", "lowest"), exact_groups, labels, KEY
    )


def _sketch_shingle_sets(documents: DataFrame, percent: int, width: int) -> DataFrame:
    """Compute each shingle set's size, digest and prefix (``lowest``: roughly the smallest quarter of its hashes).

    The prefixes of two linked sets share at least ``needed`` hashes, for either set's value of ``needed``. An empty
    set uses its document key as its digest, because it must not match other empty sets.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = compute_shingle_sets(*flatten_bytes(batch["text"]), width)
        sizes = np.diff(offsets)
        min_overlaps = (percent * sizes + 99) // 100
        min_prefix_overlaps = 1 + min_overlaps // 16
        prefix_lengths = np.minimum(sizes - min_overlaps + min_prefix_overlaps, sizes)
        digest_key_pairs = zip(compute_digests(values, offsets).items(), KEY)
        return passthrough_columns(batch, [*KEY, "doc_id"]) | {
            **{
                name: np.where(sizes > 0, digest, batch[key_column])
                for (name, digest), key_column in digest_key_pairs
            },
            "size": sizes,
            "needed": min_prefix_overlaps,
            "lowest": to_list_column(
                values[concat_ranges(offsets[:-1], offsets[:-1] + prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
        }

    schema = f"{KEY_FIELDS}, doc_id long, {DIGEST_FIELDS}, size int, needed int, lowest array<long>"
    return map_batches(repartition_if_small(documents), sketch_batch, schema)


@settled_step
def _find_candidate_nodes(classes: DataFrame) -> DataFrame:
    """Return ``(KEY, node)`` for the distinct sets that share enough prefix hashes with others to possibly match."""
    prefix_hashes = classes.select("node", F.explode("lowest").alias("shingle"))
    shared_hashes = materialize_totals(
        prefix_hashes.groupBy("shingle").count().filter(F.col("count") > 1),
        ["shingle"],
        "count",
    )
    shared_counts = (
        shared_hashes.beside(prefix_hashes, ["node"], "left_semi")
        .groupBy("node")
        .count()
    )
    candidates = classes.join(shared_counts, "node").filter(
        F.col("count") >= F.col("needed")
    )
    return candidates.select(*(f"first.{name}" for name in KEY), "node")


def _build_shingle_sets(
    documents: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        values, offsets = compute_shingle_sets(*flatten_bytes(batch["text"]), width)
        return {
            "node": batch["node"],
            "size": np.diff(offsets),
            "shingles": to_list_column(values, offsets),
        }

    candidate_docs = prefilter_documents(documents, nodes).join(nodes, KEY)
    return map_batches(
        deduplicate_by_key(candidate_docs).select("node", "text"),
        shingle_batch,
        SET_FIELDS,
    )


@settled_step
def _build_tile_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to tiles (candidate buckets) keyed by size band and its rarest shared shingles.

    Length filter: linked sets fall in the same or adjacent size bands, so each set is assigned to two bands.
    Prefix filter: with shingles ordered by document frequency, the first shingle that linked sets share must be
    followed by enough others in both to reach the threshold, which excludes boilerplate from the tiles.
    Shingles that occur in exactly the same sets would produce identical tiles, so they are collapsed into one.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n_holders"),
        F.bit_xor(F.xxhash64("node")).alias("holders"),
    )
    shared_postings = materialize_totals(
        shingle_stats.filter(F.col("n_holders") > 1), ["shingle"], "n_holders"
    ).beside(postings, ["node"])
    by_node = shared_postings.select(
        "node", "n_holders", "holders", bitmap_bit("shingle")
    ).repartition("node")
    bitmap_aggs = {f"word{index}": agg for index, agg in enumerate(bitmap_words())}
    shingle_groups = by_node.groupBy("node", "n_holders", "holders").agg(
        F.count(F.lit(1)).alias("n"),
        *(agg.alias(name) for name, agg in bitmap_aggs.items()),
    )

    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("n_holders"), "holders"
    )
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = shingle_groups.join(sets.select("node", "size"), "node").select(
        "node",
        "size",
        F.xxhash64("n_holders", "holders").alias("holders"),
        F.sum("n").over(full_window).alias("signed"),
        F.sum("n").over(frequency_window).alias("rest"),
        F.array(*(F.bit_xor(name).over(full_window) for name in bitmap_aggs)).alias(
            "bitmap"
        ),
    )
    # Widen the bands slightly so that rounding errors cannot place linked sets two bands apart.
    band = F.floor(F.log(100 / percent + 0.01, "size"))
    tile = F.explode(
        F.array(F.xxhash64("holders", band), F.xxhash64("holders", band + 1))
    )
    return entries.filter(
        100 * F.col("rest") >= percent * F.col("size").cast("long")
    ).withColumn("tile", tile)
