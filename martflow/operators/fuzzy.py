"""Fuzzy name matching within Levenshtein distance 2, using lossless blocking to avoid a cross join."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.aggregation import union_by_name
from martflow.operators.joins import MaterializedTotals, salted_join, materialize_totals
from martflow.operators.sizing import repartition_evenly
from martflow.scratch import settle, materialize_with_metric
from martflow.session import parallelism

MAX_EDITS = 2
# Strings are first blocked on a prefix of this length, which gives at most 28 deletion variants per string.
PREFIX_LENGTH = 8
# If more strings than this share a prefix variant, pairwise comparison costs more than blocking on the full string.
OPENING_CROWD = 64
# Skew is detected per hash bucket of a few variants, which keeps the table of counts small.
BUCKETS_PER_TEXT = 8
# A name of n characters has about n * n / 2 deletion variants, so longer names are first shortened by removing segments.
MAX_SHORT_NAME_LENGTH = 32
# If more names and more spellings than this share a segment, it is removed and the remainders are matched again.
CROWD = 4


def find_nearest_names(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """Return the closest ``name`` and its edit ``distance`` for each ``spelling`` with a match within two edits.

    Inserting, deleting or substituting a code point counts as one edit. Ties are broken by the smallest name.
    """
    return (
        union_by_name(generate_candidate_pairs(spellings, names))
        .select(
            "spelling",
            "name",
            F.levenshtein("spelling", "name", MAX_EDITS).alias("distance"),
        )
        .filter(F.col("distance") >= 0)
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "name")).alias("closest"))
        .select("spelling", "closest.name", "closest.distance")
    )


def generate_candidate_pairs(
    spellings: DataFrame, names: DataFrame
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(spelling, name)`` candidates that together include each spelling's closest match.

    The output grows linearly with the inputs. Exact matches skip the search. Other strings are blocked on signatures,
    such that any two strings within two edits share at least one:

    * Their prefixes can be made equal by deleting at most two characters from each. Only strings in skewed prefix
      buckets need the much more numerous signatures below.
    * Short strings can be made equal by deleting at most two characters from each.
    * Two edits leave at least one third of a long name intact and shift it by at most two positions. With that segment
      removed the strings are still within two edits, so large blocks that share it are subdivided on ``rest``.
    """
    text, is_name = F.col("text"), F.col("is_name")
    sides = ((spellings, "spelling"), (names, "name"))
    texts = union_by_name(
        df.select(F.col(side).alias("text"), F.lit(side == "name").alias("is_name"))
        for df, side in sides
    )
    source_flags = F.bool_or(is_name).alias("is_name"), F.bool_or(~is_name).alias(
        "is_spelling"
    )
    texts, text_count = materialize_with_metric(
        repartition_evenly(texts.groupBy("text").agg(*source_flags))
    )
    yield texts.filter(is_name & F.col("is_spelling")).select(
        text.alias("spelling"), text.alias("name")
    )

    num_buckets = BUCKETS_PER_TEXT * (text_count or 1)
    signatures = _prefix_signatures(texts, num_buckets)
    skewed_buckets = _find_skewed_buckets(texts, num_buckets)
    yield _pair_by_prefix(skewed_buckets.beside(signatures, ["text"], "left_anti"))

    skewed_signatures = skewed_buckets.beside(signatures, ["text"], "left_semi")
    texts = skewed_signatures.select(
        text, is_name, text.alias("rest"), F.lit(0).cast("long").alias("context")
    )
    while True:
        texts, max_length = materialize_with_metric(
            texts.distinct(), F.max(F.when(is_name, F.length("rest")))
        )
        yield _candidate_pairs_by_deletions(repartition_evenly(texts))
        if (max_length or 0) <= MAX_SHORT_NAME_LENGTH:
            return

        segmented = settle(_move_thirds_to_context(repartition_evenly(texts)))
        counts = segmented.groupBy("context").agg(
            F.count_if(is_name).alias("names"), F.count(F.lit(1)).alias("texts")
        )
        small_side_count = F.least("names", F.col("texts") - F.col("names"))
        shared_contexts = materialize_totals(
            counts.filter(small_side_count > 0), ["context"], "texts"
        )
        texts_with_counts = settle(shared_contexts.beside(segmented, ["text"]))
        yield _candidate_pairs_by_context(
            texts_with_counts.filter(small_side_count <= CROWD), shared_contexts.hot
        )
        texts = texts_with_counts.filter(small_side_count > CROWD).select(texts.columns)


def _find_skewed_buckets(texts: DataFrame, num_buckets: int) -> MaterializedTotals:
    counts = (
        _prefix_signatures(repartition_evenly(texts), num_buckets)
        .groupBy("bucket")
        .count()
    )
    return materialize_totals(
        counts.filter(F.col("count") > OPENING_CROWD), ["bucket"], "count"
    )


def _pair_by_prefix(signatures: DataFrame) -> DataFrame:
    """Pair all spellings and names that share a prefix signature. Assumes few strings per signature."""
    # Spark sizes tasks by shuffle bytes, which would give each task too many of these narrow rows to sort.
    repartitioned = signatures.repartition(
        parallelism(signatures.sparkSession), "signature"
    )
    spellings = repartitioned.filter(~F.col("is_name")).select(
        "signature", F.col("text").alias("spelling")
    )
    names = repartitioned.filter("is_name").select(
        "signature", F.col("text").alias("name")
    )
    return spellings.join(names.hint("merge"), "signature").drop("signature")


def _candidate_pairs_by_deletions(texts: DataFrame) -> DataFrame:
    """Pair spellings and names that share a deletion variant.

    Names that differ only at the deleted positions are equally close via that variant, so only the smallest is kept.
    """
    is_name = F.col("is_name")
    length = F.length("rest")
    spelling_variants = _deletions(
        texts.filter(~is_name & (length <= MAX_SHORT_NAME_LENGTH + MAX_EDITS))
    )
    name_variants = _deletions(
        texts.filter(is_name & (length <= MAX_SHORT_NAME_LENGTH))
    )
    min_names = name_variants.groupBy("signature", length, "first", "second").agg(
        F.min("text").alias("name")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode into signatures and could trigger a broadcast.
    return spelling_variants.join(min_names.hint("merge"), "signature").select(
        F.col("text").alias("spelling"), "name"
    )


def _candidate_pairs_by_context(
    texts_with_counts: DataFrame, hot: dict[int, int]
) -> DataFrame:
    """Pair spellings and names by context. One side of each context is small; the other is salted if skewed."""
    is_name = F.col("is_name")
    is_small_side = is_name == (2 * F.col("names") <= F.col("texts"))
    small_side = texts_with_counts.filter(is_small_side).select(
        "context", F.col("text").alias("other")
    )
    pairs = salted_join(
        texts_with_counts.filter(~is_small_side),
        small_side,
        ["context"],
        ["text"],
        hot=hot,
    )
    text, other = F.col("text"), F.col("other")
    return pairs.select(
        F.when(is_name, other).otherwise(text).alias("spelling"),
        F.when(is_name, text).otherwise(other).alias("name"),
    )


def _prefix_signatures(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Hash each deletion variant of the prefix. A 32-bit hash is enough, since collisions only add candidates."""
    variants = _deletions(
        texts.withColumns(
            {"rest": F.left("text", F.lit(PREFIX_LENGTH)), "context": F.lit(0)}
        )
    )
    return (
        variants.filter(F.col("second") <= PREFIX_LENGTH)
        .select("text", "is_name", F.hash("signature").alias("signature"))
        .withColumn("bucket", F.pmod("signature", F.lit(num_buckets)))
    )


def _deletions(texts: DataFrame) -> DataFrame:
    """Hash each variant of ``rest`` with two positions deleted. Positions past the end delete nothing."""
    rest = F.col("rest")
    first = F.col("first")
    second = F.col("second")
    length = F.length(rest)
    variant = F.concat(
        F.substr(rest, F.lit(1), first - 1),
        F.substr(rest, first + 1, second - first - 1),
        F.substr(rest, second + 1),
    )
    return (
        texts.withColumn("first", _explode_range(F.lit(1), length + 1))
        .withColumn("second", _explode_range(first + 1, F.greatest(first, length) + 1))
        .withColumn("signature", F.xxhash64("context", variant))
    )


def _move_thirds_to_context(texts: DataFrame) -> DataFrame:
    """Remove each third of a long ``rest`` in turn and hash it into ``context``.

    A spelling's length and segment offsets may differ from the name's by up to two.
    """
    rest, length, third, offset = map(F.col, ("rest", "length", "third", "offset"))
    tolerance = F.when(F.col("is_name"), 0).otherwise(MAX_EDITS)
    start, end = (
        F.floor(length * boundary / (MAX_EDITS + 1)).cast("int")
        for boundary in (third, third + 1)
    )
    shift = offset - start
    length_diff = F.length(rest) - length
    return (
        texts.withColumn(
            "length",
            _explode_range(F.length(rest) - tolerance, F.length(rest) + tolerance),
        )
        .filter(length > MAX_SHORT_NAME_LENGTH)
        .withColumn("third", _explode_range(F.lit(0), F.lit(MAX_EDITS)))
        .withColumn(
            "offset",
            _explode_range(F.greatest(start - tolerance, F.lit(0)), start + tolerance),
        )
        .filter(F.abs(shift) + F.abs(length_diff - shift) <= MAX_EDITS)
        .select(
            "text",
            "is_name",
            F.concat(
                F.left(rest, offset), F.substr(rest, offset + end - start + 1)
            ).alias("rest"),
            F.xxhash64(
                "context", length, third, F.substr(rest, offset + 1, end - start)
            ).alias("context"),
        )
    )


def _explode_range(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start, end))
