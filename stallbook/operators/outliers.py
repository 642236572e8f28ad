"""IQR outlier detection: a value is an outlier if it is strictly above Q3 + k(Q3 - Q1). Low values are never flagged.

Customer `profiles` are scanned several times, so pass them checkpointed, as returned by the profile operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.operators.customers import SPEND_METRICS
from stallbook.operators.frames import join_summary, broadcast_if_small, labels, to_long
from stallbook.operators.ordering import number_rows
from stallbook.operators.quantiles import (
    OUTER_QUARTILES,
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    ranked_quantile,
    sorted_quantiles,
)
from stallbook.runtime import collect_bounded, create_local_dataframe, materialize

IQR_MULTIPLIER = 1.5

# Maximum number of rows per group to process in a single task.
MAX_WINDOW_ROWS = 100_000

_ANOMALY_COLUMNS = ("customer_id", "concat(metric, '_outlier') AS anomaly_type")

# A fence computed in doubles can fall a few ULPs below an amount that it equals mathematically.
# This tolerance covers that error and is far below the smallest real difference, an eighth of a cent.
_CUTOFF = "threshold_value + 4e-15 * (abs(q1) + abs(q3))"


def upper_fence(k: float = IQR_MULTIPLIER) -> Column:
    """Compute the upper Tukey fence from the `q1` and `q3` columns."""
    return F.expr(f"q3 + {k}D * (q3 - q1)")


def customer_outliers(
    profiles: DataFrame,
    metrics: Sequence[str] = SPEND_METRICS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per customer and metric whose value exceeds the upper fence, using exact quartiles."""
    values = _metric_values(profiles, metrics)
    quartiles = exact_quantiles(values, "metric_value", OUTER_QUARTILES, ["metric"])
    joined = join_summary(
        values, quartiles.withColumn("threshold_value", upper_fence(k)), ["metric"]
    )
    return joined.filter(f"metric_value > {_CUTOFF}").selectExpr(
        *_ANOMALY_COLUMNS, "metric_value", "threshold_value"
    )


def approximate_customer_outliers(
    profiles: DataFrame,
    metrics: Sequence[str] = SPEND_METRICS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Find outliers using approximate quartiles, which are also returned. Saves one scan over `customer_outliers`."""
    values = _metric_values(profiles, metrics)
    quartiles = approximate_quantiles(
        values, "metric_value", OUTER_QUARTILES, ["metric"]
    )
    joined = join_summary(
        values, quartiles.withColumn("threshold_value", upper_fence(k)), ["metric"]
    )
    outliers = joined.filter("metric_value > threshold_value")
    return outliers.selectExpr(
        *_ANOMALY_COLUMNS, "metric_value", "q1", "q3", "threshold_value"
    )


def iterative_customer_outliers(
    profiles: DataFrame,
    metrics: Sequence[str] = SPEND_METRICS,
    k: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Remove IQR outliers repeatedly until none remain, and return each with the `round_no` that removed it.

    The remaining values are always a prefix of the sorted order, so they are ranked and checkpointed once. Each round
    only looks up positions in that checkpoint, without sorting or shuffling customers or growing the query plan.
    """
    values = _metric_values(profiles, metrics)
    numbered = number_rows(
        values.dropna(subset="metric_value"),
        ["metric_value", "customer_id"],
        by=["metric"],
    )
    ranked = materialize(numbered.select("metric", "metric_value", "position"))
    quartiles = [
        ranked_quantile("metric_value", "position", "size", p).alias(q)
        for q, p in OUTER_QUARTILES.items()
    ]
    cutoffs = dict.fromkeys(metrics, float("inf"))
    ranges = []
    for round_no in count(1):
        remaining = ranked.filter(F.col("metric_value") <= _lookup_by_metric(cutoffs))
        sizes = dict(collect_bounded(remaining.groupBy("metric").max("position")))
        exceeded = collect_bounded(
            remaining.withColumn("size", _lookup_by_metric(sizes))
            .groupBy("metric")
            .agg(*quartiles, F.max("metric_value").alias("highest"))
            .withColumn("threshold_value", upper_fence(k))
            .withColumn("cutoff", F.expr(_CUTOFF))
            .filter("highest > cutoff")
        )
        if not exceeded:
            break
        ranges += [
            (row.metric, round_no, row.threshold_value, row.cutoff, cutoffs[row.metric])
            for row in exceeded
        ]
        cutoffs = {row.metric: row.cutoff for row in exceeded}

    schema = "metric string, round_no int, threshold_value double, cutoff double, ceiling double"
    joined = values.join(
        F.broadcast(create_local_dataframe(profiles.sparkSession, ranges, schema)),
        "metric",
    )
    return joined.filter(
        "metric_value > cutoff AND metric_value <= ceiling"
    ).selectExpr(*_ANOMALY_COLUMNS, "round_no", "metric_value", "threshold_value")


def outliers_by_group(
    df: DataFrame, value: str, group_col: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows above their group's exact upper fence, added as `threshold_value`. `group_col` must be non-null.

    Most groups are small enough for a window, which takes a single shuffle. For hot keys with more than
    `MAX_WINDOW_ROWS` rows, quartiles come from a distributed sort of value counts, so their rows are not shuffled.
    """
    hot_keys = broadcast_if_small(
        df.groupBy(group_col)
        .count()
        .filter(F.col("count") > MAX_WINDOW_ROWS)
        .select(group_col)
    )
    quartiles = F.percentile(F.col(value).cast("double"), [0.25, 0.75]).over(
        Window.partitionBy(group_col)
    )
    small_groups = df.join(hot_keys, group_col, "left_anti").withColumn(
        "_quartiles", quartiles
    )
    with_quartiles = small_groups.selectExpr(
        *df.columns, "_quartiles[0] AS q1", "_quartiles[1] AS q3"
    )
    if not hot_keys.isEmpty():
        hot_key_rows = df.join(hot_keys, group_col, "left_semi")
        hot_key_quartiles = sorted_quantiles(
            hot_key_rows, value, OUTER_QUARTILES, [group_col]
        ).drop("n_values")
        with_quartiles = with_quartiles.unionByName(
            df.join(broadcast_if_small(hot_key_quartiles), group_col)
        )
    outliers = with_quartiles.withColumn("threshold_value", upper_fence(k)).filter(
        f"{value} > {_CUTOFF}"
    )
    return outliers.select(*df.columns, "threshold_value")


def quartile_summary(
    profiles: DataFrame, metrics: Sequence[str], k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the value count, exact five-number summary and upper fence for each metric."""
    values = to_long(profiles, [], metrics, "metric", "value")
    summary = exact_quantiles(
        values, "value", {"minimum": 0.0, **QUARTILES, "maximum": 1.0}, ["metric"]
    )
    all_metrics = labels(profiles.sparkSession, "metric", metrics).join(
        summary, "metric", "left"
    )
    return all_metrics.fillna(0, subset="n_values").withColumn(
        "upper_fence", upper_fence(k)
    )


def _metric_values(profiles: DataFrame, metrics: Sequence[str]) -> DataFrame:
    return to_long(profiles, ["customer_id"], metrics, "metric", "metric_value")


def _lookup_by_metric(values_by_metric: Mapping[str, float]) -> Column:
    """Look up the value for each row's metric, returning null if the metric is not in the mapping."""
    entries = ", ".join(
        f"'{metric}', '{value}'" for metric, value in values_by_metric.items()
    )
    return F.expr(f"CAST(map({entries}) AS map<string, double>)[metric]")
