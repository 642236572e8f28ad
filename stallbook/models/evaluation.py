"""Binary classifier evaluation: confusion matrix, rates, AUC, ROC curve and cross-validation.

Scored rows have a label in `actual` (0 or 1) and a `probability`, which is null if the row could not be scored. The
AUC is exact without a pairwise join: rows are counted per distinct score, and running totals over the sorted
scores give the number of controls (negatives) ranked below each case (positive).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.models.design import ModelSpec
from stallbook.models.logistic import (
    DECISION_THRESHOLD,
    HIGH_VALUE_MODEL,
    LogisticModel,
)
from stallbook.models.splits import (
    FOLDS,
    SEED,
    TRAIN_SHARE,
    assign_folds,
    split_customers,
)
from stallbook.operators.frames import labels, to_long
from stallbook.operators.ordering import running_totals
from stallbook.operators.quantiles import ranked_quantile

HOLDOUT_METRICS = ("n_train", "n_test", "accuracy", "sensitivity", "specificity", "auc")
ROC_DECIMALS = 9

_CLASS_COLUMNS = ("cases", "controls")
# Use a decimal because pair counts overflow a bigint at a few billion customers.
_AUC_EXPR = (
    "try_divide(double(sum(CAST(cases AS decimal(18,0)) * (2 * controls_so_far - controls))),"
    " 2D * sum(cases) * sum(controls))"
)


@dataclass(frozen=True)
class HoldoutResult:
    """A classifier fitted on the training set, together with its scores for all customers."""

    model: LogisticModel
    scored: DataFrame

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        spec: ModelSpec = HIGH_VALUE_MODEL,
        by: str | None = None,
        train_fraction: float = TRAIN_SHARE,
        seed: int = SEED,
    ) -> HoldoutResult:
        return cls.on_subsets(
            split_customers(profiles, train_fraction, seed, [by] if by else []),
            spec,
            by,
        )

    @classmethod
    def on_subsets(
        cls, df: DataFrame, spec: ModelSpec, by: str | None
    ) -> HoldoutResult:
        """Fit on pre-split data whose `subset` column is 'train' or 'test'."""
        model = LogisticModel.fit(df.filter("subset = 'train'"), spec, by)
        return cls(model, model.score(df).withColumn("actual", F.col(spec.target)))

    @property
    def tested(self) -> DataFrame:
        return self.scored.filter("subset = 'test'")

    def metrics(self) -> DataFrame:
        """Return `holdout_metrics` in the long format of the stored metrics table."""
        design = self.model.design
        wide_df = holdout_metrics(self.scored, design.key)
        long_df = to_long(
            wide_df, design.key, HOLDOUT_METRICS, "metric_name", "metric_value"
        )
        return long_df.select(*design.labels, "metric_name", "metric_value")


def confusion_matrix(scored_df: DataFrame) -> DataFrame:
    """Count rows for all four combinations of `predicted` and `actual`, excluding rows without a prediction."""
    cells = ", ".join(
        f"{predicted}, {actual}, count_if(predicted = {predicted} AND actual = {actual})"
        for predicted in (0, 1)
        for actual in (0, 1)
    )
    return scored_df.selectExpr(
        f"stack(4, {cells}) AS (predicted, actual, n_customers)"
    )


def holdout_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `HOLDOUT_METRICS` in one scan: the size of each `subset` and performance on the scored test rows."""
    score_counts = scored_df.groupBy(
        *by, F.expr("if(subset = 'test', probability, NULL) AS score")
    ).agg(
        F.expr("count_if(subset = 'train') AS n_train"),
        F.expr("count_if(subset = 'test') AS n_test"),
        *_class_counts("subset = 'test' AND probability IS NOT NULL"),
    )
    true_positives = f"sum(if(score >= {DECISION_THRESHOLD}D, cases, 0))"
    true_negatives = f"sum(if(score < {DECISION_THRESHOLD}D, controls, 0))"
    return (
        running_totals(score_counts, "score", ["controls"], by)
        .groupBy(*by)
        .agg(
            F.expr("nvl(sum(n_train), 0) AS n_train"),
            F.expr("nvl(sum(n_test), 0) AS n_test"),
            F.expr(
                f"try_divide({true_positives} + {true_negatives}, sum(cases + controls)) AS accuracy"
            ),
            F.expr(f"try_divide({true_positives}, sum(cases)) AS sensitivity"),
            F.expr(f"try_divide({true_negatives}, sum(controls)) AS specificity"),
            F.expr(f"{_AUC_EXPR} AS auc"),
        )
    )


def roc_curve(scored_df: DataFrame) -> DataFrame:
    """Return the origin and one ROC point per distinct probability, descending. Empty unless both classes occur."""
    threshold_counts = (
        scored_df.filter("probability IS NOT NULL")
        .groupBy(F.round("probability", ROC_DECIMALS).alias("threshold"))
        .agg(F.lit(1).alias("points"), *_class_counts())
    )
    cumulative_df = running_totals(
        threshold_counts, F.desc("threshold"), ["points", *_CLASS_COLUMNS]
    )
    origin_and_point = (
        "stack(2, if(points_so_far = 1, 0L, NULL), double(NULL), 0D, 0D,"
        " points_so_far, threshold, cases_so_far / cases_total, controls_so_far / controls_total)"
    )
    curve_df = cumulative_df.filter("cases_total > 0 AND controls_total > 0")
    return curve_df.selectExpr(
        f"{origin_and_point} AS (point, threshold, tpr, fpr)"
    ).filter("point IS NOT NULL")


def predictor_auc(
    df: DataFrame, predictors: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each predictor's univariate AUC, choosing `direction` by comparing the case and control medians."""
    long_df = to_long(
        df, [f"{label_col} AS actual"], predictors, "predictor", "score"
    ).dropna()
    score_counts = long_df.groupBy("predictor", "score").agg(*_class_counts())
    metrics_df = (
        running_totals(score_counts, "score", _CLASS_COLUMNS, ["predictor"])
        .groupBy("predictor")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in _CLASS_COLUMNS),
            *(
                ranked_quantile("score", f"{name}_so_far", f"{name}_total", 0.5).alias(
                    name
                )
                for name in _CLASS_COLUMNS
            ),
            F.expr(f"{_AUC_EXPR} AS auc"),
        )
    )
    return (
        labels(df.sparkSession, "predictor", predictors)
        .join(metrics_df, "predictor", "left")
        .selectExpr(
            "predictor",
            "nvl(n_cases, 0) AS n_cases",
            "nvl(n_controls, 0) AS n_controls",
            "CASE WHEN cases >= controls THEN 'higher' WHEN cases < controls THEN 'lower' END AS direction",
            "if(cases >= controls, auc, 1 - auc) AS auc",
        )
    )


def cross_validate(
    profiles: DataFrame,
    spec: ModelSpec = HIGH_VALUE_MODEL,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute `holdout_metrics` for each fold, training on the other folds. All fits share each pass over the data."""
    folds_df = assign_folds(
        profiles.select("customer_id", spec.target, *spec.predictors), n_folds, seed
    )
    exploded_df = folds_df.withColumnRenamed("fold", "own_fold").selectExpr(
        "*", f"explode(sequence(0, {n_folds - 1})) AS fold"
    )
    holdout = HoldoutResult.on_subsets(
        exploded_df.selectExpr("*", "if(fold = own_fold, 'test', 'train') AS subset"),
        spec,
        "fold",
    )
    return holdout_metrics(holdout.scored, ["fold"]).filter("n_test > 0")


def _class_counts(condition: str = "true") -> list[Column]:
    return [
        F.expr(f"count_if({condition} AND actual = 1) AS cases"),
        F.expr(f"count_if({condition} AND actual = 0) AS controls"),
    ]
