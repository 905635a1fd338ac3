"""Train/test splitting of labeled rows for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def split_by_id(id_col: str, label_col: str) -> Column:
    """Return ``unlabeled`` if the label is null, ``test`` if the id is divisible by five, and ``train`` otherwise.

    Splitting by id keeps all labeled rows of an entity in the same split, which prevents train/test leakage.
    """
    is_test = F.col(id_col) % TEST_SPLIT_MODULUS == 0
    return (
        F.when(F.col(label_col).isNull(), "unlabeled")
        .when(is_test, "test")
        .otherwise("train")
    )
