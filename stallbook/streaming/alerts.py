"""Revenue-drop alerts computed from a stream of stored orders, and retracted when late orders invalidate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators import drops
from stallbook.operators.drops import DropRule
from stallbook.operators.frames import bloom_filter_by_keys
from stallbook.operators.revenue import seller_days
from stallbook.runtime import distinct_values, materialize
from stallbook.sources.schemas import Table
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.sinks import start_sink

SALE_DAYS = Table(
    "live",
    "sale_days",
    ("seller_id string", "order_date date", "revenue decimal(18,2)"),
    key=("seller_id", "order_date"),
    partition_by="order_date",
)
REVENUE_ALERTS = Table(
    "live",
    "revenue_alerts",
    (
        "seller_id string",
        "order_date date",
        "value decimal(18,2)",
        "expected_value decimal(18,2)",
        "threshold decimal(18,2)",
    ),
    key=("seller_id", "order_date"),
    partition_by="order_date",
)


def start_revenue_alerts(
    warehouse: Warehouse,
    orders: DataFrame,
    interval: str | None = None,
    rule: DropRule = DropRule(),
) -> list[StreamingQuery]:
    """Start a stream that maintains revenue-drop alerts per seller and day.

    Each micro-batch re-evaluates the sellers it contains, from its earliest order date onward. Earlier dates only
    provide those sellers' baselines; their alerts are not re-evaluated.
    """
    warehouse.prepare(SALE_DAYS, REVENUE_ALERTS)

    def write_batch(updates: DataFrame, _batch_id: int) -> None:
        dates = distinct_values(updates, "order_date")
        if not dates:
            return
        warehouse.merge(SALE_DAYS, updates, dates)
        sellers = updates.select("seller_id").distinct()
        in_range = F.col("order_date") >= dates[0]

        def filter_affected(df: DataFrame) -> DataFrame:
            return bloom_filter_by_keys(df.filter(in_range), sellers, "seller_id").join(
                sellers, "seller_id", "left_semi"
            )

        history = warehouse.read(SALE_DAYS)
        sale_days = filter_affected(history).unionByName(
            drops.baseline_days(history, sellers, dates[0], rule=rule)
        )
        flagged = drops.flag_revenue_drops(sale_days, rule).filter(
            in_range & F.col("is_anomaly")
        )
        revisions = materialize(
            drops.diff_results(filter_affected(warehouse.read(REVENUE_ALERTS)), flagged)
        )
        warehouse.merge(
            REVENUE_ALERTS,
            drops.revised_rows(revisions),
            distinct_values(revisions, "order_date"),
            revisions,
        )

    return [
        start_sink(
            seller_days(orders), warehouse, REVENUE_ALERTS.name, write_batch, interval
        )
    ]
