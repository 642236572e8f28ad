"""Revenue drop detection: flag days on which a seller's revenue falls well below its trailing average.

The input has one row per seller and sale date (a "sale day"), as produced by `revenue.seller_days`, so window
partitions are bounded by the number of dates. Flags are computed with exact decimal arithmetic; only the reported
baseline and threshold are rounded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE, exact_mean
from stallbook.operators.frames import bloom_filter_by_keys
from stallbook.runtime import materialize

# Label values written to the results table.
METRIC = "seller_daily_revenue"
DROP_LABEL = "Revenue drop"
NORMAL_LABEL = "Normal"

SALE_DAY_KEY = ["seller_id", "order_date"]

# Bit width of both the seller hash bucket field and the row number field of an anomaly ID.
_ID_BITS = 20
# Initial baseline lookback, in calendar days per required sale day.
_RECENT_DAYS_PER_SALE_DAY = 4


@dataclass(frozen=True)
class DropRule:
    """A day is a drop if its revenue is below `ratio` times the mean of up to `days` preceding days."""

    days: int = 7
    ratio: Decimal = Decimal("0.70")


def detect_revenue_drops(
    sale_days: DataFrame, rule: DropRule = DropRule()
) -> DataFrame:
    """Run `flag_revenue_drops` and assign an anomaly ID to each row."""
    return with_anomaly_ids(flag_revenue_drops(sale_days, rule))


def with_anomaly_ids(flagged: DataFrame) -> DataFrame:
    """Add `anomaly_id` as the first column. The input must contain all rows for each date it covers.

    An ID packs the epoch day, the seller's hash bucket, and the seller's row number within that date and bucket.
    IDs are therefore unique and deterministic, and the numbering of each date is distributed across tasks.
    """
    bucketed = flagged.withColumn(
        "_bucket", F.pmod(F.xxhash64("seller_id"), F.lit(1 << _ID_BITS))
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket", "order_date").orderBy("seller_id")
    )
    prefix = F.shiftleft(F.unix_date("order_date").cast("long"), _ID_BITS) + F.col(
        "_bucket"
    )
    return bucketed.select(
        (F.shiftleft(prefix, _ID_BITS) + row_number).alias("anomaly_id"),
        *flagged.columns,
    )


def baseline_days(
    history: DataFrame,
    sellers: DataFrame,
    start: date,
    summarise: Callable[[DataFrame], DataFrame] = lambda sale_days: sale_days,
    rule: DropRule = DropRule(),
    summarised: DataFrame | None = None,
) -> DataFrame:
    """Return up to `rule.days` of the latest sale days before `start` for each seller in `sellers`.

    `summarise` aggregates rows of `history` into sale days. The initial lookback covers most sellers, and older rows
    are Bloom-filtered to the remaining sellers, which keeps the shuffle small regardless of history length.
    `summarised` supplies pre-aggregated sale days for dates that `history` does not cover.
    """
    sellers = sellers.select("seller_id")
    day = F.col("order_date")
    lookback_start = F.date_sub(F.lit(start), _RECENT_DAYS_PER_SALE_DAY * rule.days)

    def get_sale_days(seller_ids: DataFrame, date_filter: Column) -> DataFrame:
        sale_days = summarise(
            bloom_filter_by_keys(history.filter(date_filter), seller_ids, "seller_id")
        )
        if summarised is None:
            return sale_days
        return sale_days.unionByName(
            bloom_filter_by_keys(
                summarised.filter(date_filter), seller_ids, "seller_id"
            )
        )

    recent = materialize(
        get_sale_days(sellers, (day >= lookback_start) & (day < start))
    )
    counts = (
        recent.unionByName(sellers, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(F.count(day).alias("days"))
    )
    older = get_sale_days(
        counts.filter(F.col("days") < rule.days), day < lookback_start
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("seller_id").orderBy(day.desc())
    )
    latest = (
        recent.unionByName(older)
        .withColumn("_age", recency_rank)
        .filter(F.col("_age") <= rule.days)
    )
    return latest.drop("_age").join(sellers.distinct(), "seller_id", "left_semi")


def flag_revenue_drops(sale_days: DataFrame, rule: DropRule = DropRule()) -> DataFrame:
    """Flag drops by comparing each sale day with the seller's preceding sale days, regardless of date gaps."""
    window = (
        Window.partitionBy("seller_id")
        .orderBy("order_date")
        .rowsBetween(-rule.days, -1)
    )
    flagged = _apply_drop_rule(
        sale_days, F.sum("revenue").over(window), F.count("*").over(window), rule
    )
    return flagged.selectExpr(
        *SALE_DAY_KEY,
        f"'{METRIC}' AS metric",
        "value",
        "expected_value",
        "threshold",
        f"if(is_anomaly, '{DROP_LABEL}', '{NORMAL_LABEL}') AS anomaly_type",
        "is_anomaly",
    )


def detect_calendar_drops(
    sale_days: DataFrame, last_date: Column, rule: DropRule = DropRule()
) -> DataFrame:
    """Return drops against a calendar-day baseline, including days without sales after a seller's first sale.

    A day without sales can only be a drop while its baseline still contains a sale. Only those days are
    generated, which avoids creating a row for every seller and date up to `last_date`.
    """
    window = Window.partitionBy("seller_id").orderBy(F.unix_date("order_date"))
    before_next_sale = F.date_sub(F.lead("order_date").over(window), 1)
    spans = sale_days.select(
        "seller_id",
        "revenue",
        F.col("order_date").alias("sale_date"),
        F.first("order_date").over(window).alias("first_sale"),
        F.least(before_next_sale, F.date_add("order_date", rule.days), last_date).alias(
            "span_end"
        ),
    )
    daily = spans.selectExpr(
        "*", "explode(sequence(sale_date, span_end)) AS order_date"
    ).selectExpr(
        *SALE_DAY_KEY,
        "first_sale",
        "if(order_date = sale_date, revenue, 0) AS revenue",
        "order_date != sale_date AS is_silent",
    )
    baseline_count = F.least(F.datediff("order_date", "first_sale"), F.lit(rule.days))
    flagged = _apply_drop_rule(
        daily,
        F.sum("revenue").over(window.rangeBetween(-rule.days, -1)),
        baseline_count,
        rule,
    )
    return flagged.filter("is_anomaly").select(
        *SALE_DAY_KEY, "value", "expected_value", "threshold", "is_silent"
    )


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the sale days that differ between two results, with the `change` type and both versions as structs."""
    value_struct = (
        f"struct({', '.join(name for name in old.columns if name not in SALE_DAY_KEY)})"
    )
    joined = old.selectExpr(*SALE_DAY_KEY, f"{value_struct} AS old").join(
        new.selectExpr(*SALE_DAY_KEY, f"{value_struct} AS new"), SALE_DAY_KEY, "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
    return joined.filter("old IS DISTINCT FROM new").selectExpr("*", change_type)


def revised_rows(changes: DataFrame) -> DataFrame:
    """Return the new version of each added or changed row in the output of `diff_results`."""
    return changes.filter("new IS NOT NULL").select(*SALE_DAY_KEY, "new.*")


def _apply_drop_rule(
    daily: DataFrame, baseline_sum: Column, baseline_count: Column, rule: DropRule
) -> DataFrame:
    with_baseline = daily.withColumns(
        {"_sum": baseline_sum.cast("decimal(20,2)"), "_days": baseline_count}
    )
    threshold_sum = F.col("_sum") * F.lit(rule.ratio)
    return with_baseline.withColumns(
        {
            "value": F.col("revenue"),
            "expected_value": exact_mean("_sum", "_days").cast(TOTAL_TYPE),
            "threshold": exact_mean(threshold_sum, "_days").cast(TOTAL_TYPE),
            "is_anomaly": F.coalesce(
                F.expr("revenue * int(_days)") < threshold_sum, F.lit(False)
            ),
        }
    )
