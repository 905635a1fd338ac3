"""Asking-price estimation for listings without a parseable price."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.prices import plain_amount
from martflow.functions.text import name_key
from martflow.operators.joins import salted_join
from martflow.plans.models.holdout import split_by_id
from martflow.plans.public_data.listings import CITY_KEY
from martflow.scratch import settle, materialize_with_metric

CATEGORICAL_COLUMNS = ("state", "city", "property_type")
ROOM_COUNT_COLUMNS = ("bedroom_count", "bathroom_count", "parking_count")
# Hash buckets for the low-cardinality state, property type and room count features. This fixes the model size.
NUM_HASH_FEATURES = 512
RIDGE_PENALTY = 1e-3
# Shrinks each city's premium toward zero, as if the city had this many extra observations with zero residual.
PRIOR_WEIGHT = 1.0


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Return the parsed ``asking_price`` (if any), ``split`` and ``predicted_price`` for each listing observation.

    Fits a ridge regression of log price on state, property type and room counts using the training split. City has too
    high a cardinality to be a feature, so a per-city premium is computed from the residuals and joined back. Unknown or
    unseen values contribute nothing. If there are no priced training rows, every prediction is one dollar.
    """
    features_df = listings.select(
        "listing_id",
        "RunDate",
        F.nullifzero(plain_amount("price")).alias("asking_price"),
        *(
            F.coalesce(name_key(name), F.lit("")).alias(name)
            for name in CATEGORICAL_COLUMNS
        ),
        *ROOM_COUNT_COLUMNS,
    ).withColumn("split", split_by_id("listing_id", "asking_price"))
    output_cols = ("listing_id", "RunDate", "asking_price", "split")

    train_df, group_count = materialize_with_metric(
        features_df.filter(F.col("split") == "train")
        .groupBy(*CATEGORICAL_COLUMNS, *ROOM_COUNT_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("sightings"),
            F.avg(F.ln("asking_price")).alias("label"),
        )
    )
    if not group_count:
        return features_df.select(*output_cols, F.lit(1.0).alias("predicted_price"))

    model = _build_regression_pipeline().fit(train_df)
    weighted_residual_sum = F.sum(
        (F.col("label") - F.col("prediction")) * F.col("sightings")
    )
    premiums_df = (
        model.transform(train_df)
        .groupBy(*CITY_KEY)
        .agg(
            (weighted_residual_sum / (F.sum("sightings") + PRIOR_WEIGHT)).alias(
                "premium"
            )
        )
    )
    joined_df = salted_join(
        features_df, settle(premiums_df), CITY_KEY, spread_by=["listing_id"], how="left"
    )
    estimate = F.exp(F.col("prediction") + F.coalesce("premium", F.lit(0.0)))
    return model.transform(joined_df).select(
        *output_cols, F.greatest(F.rint(estimate), F.lit(1.0)).alias("predicted_price")
    )


def _build_regression_pipeline() -> Pipeline:
    cols = ["state", "property_type", *ROOM_COUNT_COLUMNS]
    hasher = FeatureHasher(
        inputCols=cols,
        categoricalCols=cols,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return Pipeline(
        stages=[
            hasher,
            LinearRegression(
                solver="normal", regParam=RIDGE_PENALTY, weightCol="sightings"
            ),
        ]
    )
