"""Aggregates for the exploratory charts: histograms, top countries and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import total
from stallbook.operators.frames import join_collected_summary, to_long
from stallbook.runtime import collect_bounded, create_local_dataframe

# Default histogram metrics and bin counts.
LINEAR_METRICS = ("purchase_frequency", "recency", "tenure")
LINEAR_BINS = 30
LOG_METRICS = ("total_spend", "avg_order_value")
LOG_BINS = 50


def linear_histograms(
    profiles: DataFrame,
    metrics: Sequence[str] = LINEAR_METRICS,
    bins: int = LINEAR_BINS,
) -> DataFrame:
    """Compute a histogram per metric, with the first and last bins centred on its minimum and maximum.

    Empty bins are included. `profiles` is scanned twice, regardless of the number of metrics.
    """
    return _histograms(to_long(profiles, [], metrics, "metric", "value").dropna(), bins)


def log_histograms(
    profiles: DataFrame, metrics: Sequence[str] = LOG_METRICS, bins: int = LOG_BINS
) -> DataFrame:
    """Compute histograms like `linear_histograms`, but on a log10 scale. Non-positive values are excluded."""
    positive = to_long(profiles, [], metrics, "metric", "value").filter("value > 0")
    histograms = _histograms(positive.withColumn("value", F.log10("value")), bins)
    return histograms.withColumn("bin_center", F.pow(10.0, "bin_center"))


def top_countries(profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top countries by revenue. Ties share a rank, and a null country is treated as its own group."""
    revenue = profiles.groupBy("country").agg(
        total("total_spend").alias("total_revenue")
    )
    ranked = revenue.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("total_revenue")))
    )
    return ranked.filter(F.col("rank") <= top_n)


def correlations(profiles: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of metrics in one scan, dropping nulls pairwise.

    The correlation is null if either metric is constant over the remaining rows.
    """
    pairs = list(combinations_with_replacement(metrics, 2))
    stack_args = ", ".join(
        f"{pair_id}, {a}, {b}" for pair_id, (a, b) in enumerate(pairs)
    )
    pearson = "try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b) * regr_syy(a, b)))"
    pair_stats = (
        profiles.selectExpr(*(f"double({metric}) AS {metric}" for metric in metrics))
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr(f"if(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS r"),
        )
    )
    all_pairs = {
        (pair_id, *names)
        for pair_id, pair in enumerate(pairs)
        for names in (pair, pair[::-1])
    }
    cells = create_local_dataframe(
        profiles.sparkSession,
        sorted(all_pairs),
        "pair int, metric_a string, metric_b string",
    )
    return cells.join(pair_stats, "pair", "left").selectExpr(
        "metric_a",
        "metric_b",
        "nvl(n_pairs, 0) AS n_pairs",
        "if(metric_a = metric_b OR abs(r) > 1, signum(r), r) AS correlation",
    )


def correlation_matrix(pairs: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot the output of `correlations` into a single-partition square matrix, in the order of `metrics`."""
    matrix = pairs.groupBy(F.col("metric_a").alias("metric")).agg(
        *(
            F.expr(f"max(correlation) FILTER (WHERE metric_b = '{metric}') AS {metric}")
            for metric in metrics
        )
    )
    return matrix.repartition(1).sortWithinPartitions(
        F.array_position(F.lit(list(metrics)), F.col("metric"))
    )


def _histograms(values: DataFrame, bins: int) -> DataFrame:
    if bins < 2:
        raise ValueError(f"a histogram needs at least two bins, not {bins}")
    summary = values.groupBy("metric").agg(
        F.min("value").alias("low"), F.expr("max(value) - min(value) AS span")
    )
    ranges = collect_bounded(summary)
    # The epsilon assigns a value on a bin edge to the upper bin, even if its logarithm was rounded down.
    nearest_bin = f"int(floor(nvl(try_divide((value - low) * {bins - 1}, span), 0) + 0.5D + 1e-11))"
    binned = join_collected_summary(
        values, ranges, summary.schema, ["metric"]
    ).selectExpr("metric", "low", "span", f"{nearest_bin} AS bin", "1L AS customers")
    empty_bins = create_local_dataframe(
        values.sparkSession, ranges, summary.schema
    ).selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS customers")
    return (
        binned.unionByName(empty_bins)
        .groupBy(
            "metric", "bin", F.expr(f"low + bin * span / {bins - 1} AS bin_center")
        )
        .agg(F.sum("customers").alias("n_customers"))
    )
