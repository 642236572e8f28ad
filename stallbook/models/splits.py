"""Reproducible customer splits. They depend on the seed and the set of ids, never on row order."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.ordering import number_rows

SEED = 42
TRAIN_SHARE = 0.7
FOLDS = 5


def split_customers(
    customers: DataFrame,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `subset`: 'train' for exactly `train_share` of the customers, rounded down, and 'test' for the rest."""
    if not 0 <= train_share <= 1:
        raise ValueError(
            f"the training share must be between 0 and 1, not {train_share}"
        )
    fraction = Fraction(train_share).limit_denominator(1_000_000)
    is_train = f"position * {fraction.denominator} <= group_size * {fraction.numerator}"
    return _assign_random_order(customers, seed, by).selectExpr(
        *customers.columns, f"if({is_train}, 'train', 'test') AS subset"
    )


def assign_folds(
    customers: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based `fold`, assigned round-robin over the customers in seeded random order."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    return _assign_random_order(customers, seed, ()).selectExpr(
        *customers.columns, f"int((position - 1) % {n_folds}) AS fold"
    )


def _assign_random_order(
    customers: DataFrame, seed: int, by: Sequence[str]
) -> DataFrame:
    hashed_df = customers.withColumn(
        "_draw", F.md5(F.concat(F.lit(f"{seed}:"), "customer_id"))
    )
    return number_rows(hashed_df, ["_draw", "customer_id"], by)
