"""Load the valid rows of a table and quarantine the rest for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.dispatch import Transform
from martflow.plans import CLEANED_SCHEMA, QUARANTINE_SCHEMA
from martflow.session import run_concurrently
from martflow.sources import Target

REASON_COLUMN = "reason"


def load_or_quarantine(
    checked_df: DataFrame, target: Target, table: str, clean: Transform = lambda df: df
) -> DataFrame:
    """Write each row to exactly one of two tables, and return the quarantine table read back from the target.

    Rows with a ``reason`` go unchanged to ``quarantine.<table>``. The rest are cleaned and written to
    ``silver.<table>_accepted``.
    """
    is_valid = F.col(REASON_COLUMN).isNull()
    rejected, _ = run_concurrently(
        target.spark,
        [
            lambda: target.replace(
                checked_df.filter(~is_valid), f"{QUARANTINE_SCHEMA}.{table}"
            ),
            lambda: target.replace(
                clean(checked_df.filter(is_valid).drop(REASON_COLUMN)),
                f"{CLEANED_SCHEMA}.{table}_accepted",
            ),
        ],
    )
    return rejected
