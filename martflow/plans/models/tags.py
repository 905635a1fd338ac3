"""Retail outlet classification by name and brand, to recover untagged POIs that the retail filter drops."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import name_key, null_tokens
from martflow.operators.inline import inline_table
from martflow.operators.sizing import coalesce_to_cores, spread_if_small
from martflow.plans.market.outlets import RETAIL_TAG
from martflow.plans.models.holdout import split_by_id

# Hash buckets for tokens. This fixes the model size at 4 MB regardless of vocabulary size.
NUM_HASH_FEATURES = 2**18


def classify_retail(pois: DataFrame) -> DataFrame:
    """Return each row's tag-derived ``is_retail`` label, ``split`` and predicted retail ``probability``.

    Naive Bayes works well because names are short and single tokens such as "toko" (shop) are highly predictive. It
    also needs only one pass over the training rows.
    """
    tokenized_df = (
        spread_if_small(pois.select("poi_id", "poi_name", "brand", "tags"))
        .withColumn(
            "is_retail", F.lower(null_tokens("tags")).contains(RETAIL_TAG.lower())
        )
        .withColumns(
            {
                "split": split_by_id("poi_id", "is_retail"),
                "words": _tokenize_name_and_brand(),
            }
        )
    )
    train_df = tokenized_df.filter(F.col("split") == "train").select(
        "words", F.col("is_retail").cast("double").alias("label")
    )
    # Add one empty example per class to smooth the prior and keep both classes in the model even if one has no rows.
    prior_df = inline_table(
        pois.sparkSession, [([], 0.0), ([], 1.0)], "words array<string>, label double"
    )

    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    train_features_df = hashing_tf.transform(
        coalesce_to_cores(train_df).unionByName(prior_df)
    )
    model = NaiveBayes(predictionCol="", rawPredictionCol="").fit(train_features_df)
    scored_df = model.transform(hashing_tf.transform(tokenized_df))
    probability = vector_to_array(F.col("probability"))[1]
    return scored_df.select(
        "poi_id",
        "poi_name",
        "brand",
        "is_retail",
        "split",
        probability.alias("probability"),
    )


def _tokenize_name_and_brand() -> Column:
    """Split the name into word tokens and append the brand as a single token, normalizing case."""
    name, brand = (
        F.coalesce(name_key(F.lower(col_name)), F.lit(""))
        for col_name in ("poi_name", "brand")
    )
    return F.array_append(
        F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]+"), 0),
        F.concat(F.lit("brand="), brand),
    )
