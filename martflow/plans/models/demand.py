"""Regression model for the expected number of outlets per district."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.regression import fit_least_squares
from martflow.scratch import settle


def predict_supply(totals: DataFrame) -> DataFrame:
    """Add ``expected_poi`` and ``supply_ratio``, keeping only districts with positive total and class-A populations.

    Regresses ``log1p(total_poi)`` on the logs of both populations. A ratio below 1 means fewer outlets than is typical
    for districts of similar size and wealth.
    """
    districts_df = settle(
        totals.filter((F.col("population") > 0) & (F.col("total_ses_a") > 0))
    )
    log_prediction = fit_least_squares(
        districts_df, F.log1p("total_poi"), [F.ln("population"), F.ln("total_ses_a")]
    )
    return districts_df.withColumns(
        {
            "expected_poi": F.expm1(log_prediction),
            "supply_ratio": (1 + F.col("total_poi")) / F.exp(log_prediction),
        }
    )
