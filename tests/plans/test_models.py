import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from martflow.plans.market.census import OCCUPATIONS, POPULATION
from martflow.plans.models import prices, queries, segments, tags
from tests.helpers import data_dir, collect_sorted, make_source_df


def replace_holdout_values(df, column, value):
    """Set `column` to `value` in the holdout rows, leaving other rows unchanged."""
    return df.withColumn(
        column, F.when(F.col(df.columns[0]) % 5 == 0, value).otherwise(F.col(column))
    )


def test_segments_have_low_inertia_and_correct_centroid_distances(spark):
    result = (
        queries.village_segments(spark, str(data_dir("sf0.01")))
        .toPandas()
        .set_index("objectid")
        .sort_index()
    )
    census = (
        pd.read_parquet(data_dir("sf0.01") / "demografi.parquet")
        .set_index("objectid")
        .sort_index()
    )
    counts = census[list(OCCUPATIONS)]
    population = census[POPULATION]
    is_valid = (
        (population > 0)
        & (counts >= 0).all(axis=1)
        & (counts.sum(axis=1) <= population)
    )
    shares = counts[is_valid].div(population[is_valid], axis=0)
    assert list(result.index) == list(shares.index)

    centroids = shares.groupby(result.segment).mean()
    squared_distances = np.square(
        shares.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert result.squared_distance.to_numpy() == pytest.approx(
        squared_distances[np.arange(len(result)), result.segment]
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.99
    assert (
        result.squared_distance.sum()
        <= 0.08 * np.square(shares - shares.mean()).to_numpy().sum()
    )


def test_segments_are_empty_without_valid_villages(spark):
    assert (
        segments.village_segments(
            make_source_df(spark, "demografi", {"objectid": 1, POPULATION: 5})
        ).count()
        == 0
    )


def test_retail_classifier_meets_holdout_auc_threshold(spark):
    predictions = queries.retail_tag_classifier(
        spark, str(data_dir("sf0.01"))
    ).toPandas()
    assert len(predictions) == len(
        pd.read_parquet(data_dir("sf0.01") / "data_services.parquet")
    )
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.split == "unlabeled") == predictions.is_retail.isna()).all()
    group_keys = [predictions[column].str.lower() for column in ("poi_name", "brand")]
    assert (
        predictions.groupby(group_keys, dropna=False).probability.nunique().max() == 1
    )

    holdout = predictions[predictions.split == "test"]
    positive_scores, negative_scores = (
        holdout.probability[holdout.is_retail == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.95


def test_holdout_tags_do_not_leak_into_predictions(source):
    pois_df = source.read("data_services")
    before_df, after_df = map(
        tags.classify_retail,
        (pois_df, replace_holdout_values(pois_df, "tags", "Retail")),
    )
    assert collect_sorted(before_df, "poi_id", "probability") == collect_sorted(
        after_df, "poi_id", "probability"
    )


@pytest.mark.parametrize("known_tags", [None, "Retail", "Office"])
def test_classifier_returns_probabilities_for_single_class_or_unlabeled_data(
    spark, known_tags
):
    pois_df = make_source_df(
        spark,
        "data_services",
        {"poi_id": 1, "tags": known_tags},
        {"poi_id": 2, "poi_name": "🛒"},
    )
    assert [
        0 < row.probability < 1 for row in tags.classify_retail(pois_df).collect()
    ] == [True, True]


def test_price_model_outperforms_median_baseline(spark):
    predictions = queries.property_price_model(
        spark, str(data_dir("sf0.01"))
    ).toPandas()
    assert len(predictions) == len(
        pd.read_parquet(data_dir("sf0.01") / "australian_property.parquet")
    )
    assert (
        np.isfinite(predictions.predicted_price) & (predictions.predicted_price > 0)
    ).all()

    holdout = predictions[predictions.split == "test"]
    median = predictions.asking_price[predictions.split == "train"].median()

    def mean_absolute_log_error(predicted):
        return np.log(predicted / holdout.asking_price).abs().mean()

    assert mean_absolute_log_error(
        holdout.predicted_price
    ) <= 0.45 * mean_absolute_log_error(median)


def test_holdout_prices_do_not_leak_into_predictions(source):
    listings_df = source.read("australian_property")
    before_df, after_df = map(
        prices.estimate_prices,
        (listings_df, replace_holdout_values(listings_df, "price", "$7")),
    )
    assert collect_sorted(before_df, "listing_id", "predicted_price") == collect_sorted(
        after_df, "listing_id", "predicted_price"
    )


@pytest.mark.parametrize(
    "known_prices", [[], ["$0"], ["$500"], ["$1", "$999,999,999,999"]]
)
def test_price_model_handles_missing_unseen_and_extreme_features(spark, known_prices):
    labeled_rows = (
        {"listing_id": 1, "price": price, "bedroom_count": bedrooms}
        for bedrooms, price in enumerate(known_prices)
    )
    unlabeled_rows = (
        {"listing_id": 2},
        {"listing_id": 3, "city": "Nowhere", "bedroom_count": 2**63 - 1},
    )
    predictions = prices.estimate_prices(
        make_source_df(spark, "australian_property", *labeled_rows, *unlabeled_rows)
    ).collect()
    assert len(predictions) == len(known_prices) + 2 and all(
        0 < row.predicted_price < np.inf for row in predictions
    )
