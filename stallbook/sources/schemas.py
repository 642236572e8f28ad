"""Schemas for source records and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

# Fields of the four source entities, in source order. All are strings.
RECORD_FIELDS = {
    "orders": (
        "order_id",
        "seller_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
        "status",
        "dt",
    ),
    "sellers": ("seller_id", "name", "country", "joined_date"),
    "products": ("product_id", "name", "category", "base_price"),
    "customers": ("customer_id", "email", "city", "signup_date"),
}


def record_schema(entity: str) -> str:
    """Return an entity's raw record schema as a DDL string."""
    return ", ".join(f"{field} string" for field in RECORD_FIELDS[entity])


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. Each column is declared as 'name type', followed by 'NULL' if it is nullable."""

    layer: str
    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    partition_by: str | None = None
    checks: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split()[:2] for column in self.columns)

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def rules(self) -> list[str]:
        """The NOT NULL and CHECK constraints that every row must satisfy, as SQL predicates."""
        required = (
            column.split()[0] for column in self.columns if not column.endswith(" NULL")
        )
        return [*(f"{name} IS NOT NULL" for name in required), *self.checks]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


ORDERS = Table(
    "silver",
    "orders",
    (
        "order_id string",
        "seller_id string",
        "customer_id string",
        "product_id string",
        "order_date date",
        "quantity int",
        "total_amount decimal(12,2)",
        "status string",
    ),
    key=("order_id",),
    partition_by="order_date",
)
SELLERS = Table(
    "silver",
    "sellers",
    ("seller_id string", "name string", "country string NULL", "joined_date date NULL"),
    key=("seller_id",),
)
PRODUCTS = Table(
    "silver",
    "products",
    (
        "product_id string",
        "name string",
        "category string NULL",
        "base_price decimal(12,2) NULL",
    ),
    key=("product_id",),
)
CUSTOMERS = Table(
    "silver",
    "customers",
    (
        "customer_id string",
        "email string NULL",
        "city string NULL",
        "signup_date date NULL",
    ),
    key=("customer_id",),
)

REVENUE_ANALYSIS = Table(
    "gold",
    "revenue_analysis",
    (
        "order_date date",
        "total_orders bigint",
        "total_revenue decimal(18,2)",
        "average_order_value decimal(12,2) NULL",
        "total_commission decimal(18,2)",
    ),
    key=("order_date",),
    partition_by="order_date",
)
SELLER_ANALYSIS = Table(
    "gold",
    "seller_analysis",
    (
        "seller_id string",
        "seller_name string NULL",
        "order_date date",
        "total_orders bigint",
        "revenue decimal(18,2)",
        "average_order_value decimal(12,2)",
        "rank int",
    ),
    key=("seller_id", "order_date"),
    partition_by="order_date",
)
CATEGORY_ANALYSIS = Table(
    "gold",
    "category_analysis",
    (
        "category string NULL",
        "order_date date",
        "total_orders bigint",
        "revenue decimal(18,2)",
        "average_order_value decimal(12,2)",
    ),
    key=("category", "order_date"),
    partition_by="order_date",
)
ANOMALY_RESULTS = Table(
    "gold",
    "anomaly_results",
    (
        "anomaly_id bigint",
        "seller_id string",
        "order_date date",
        "metric string",
        "value decimal(18,2)",
        "expected_value decimal(18,2) NULL",
        "threshold decimal(18,2) NULL",
        "anomaly_type string",
        "is_anomaly boolean",
    ),
    key=("seller_id", "order_date"),
    partition_by="order_date",
)
REGRESSION_RESULTS = Table(
    "gold",
    "regression_results",
    (
        "variable string",
        "coefficient double NULL",
        "p_value double NULL",
        "r_squared double NULL",
        "analysis_date date",
    ),
    key=("variable", "analysis_date"),
    partition_by="analysis_date",
)
KPI_COUNTRY = Table(
    "gold",
    "kpi_country",
    (
        "country string",
        "n_customers bigint",
        "total_revenue decimal(18,2)",
        "avg_order_value decimal(14,2)",
        "avg_recency_days decimal(10,2)",
        "pct_high_value decimal(5,2)",
        "run_date date",
    ),
    key=("country",),
)
KPI_MONTHLY = Table(
    "gold",
    "kpi_monthly",
    (
        "year_month string",
        "month_date date",
        "n_orders bigint",
        "n_customers bigint",
        "total_revenue decimal(18,2)",
        "run_date date",
    ),
    key=("year_month",),
)
CUSTOMER_ANOMALIES = Table(
    "gold",
    "customer_anomalies",
    (
        "customer_id string",
        "anomaly_type string",
        "metric_value decimal(18,2)",
        "threshold_value decimal(18,2)",
        "detected_at timestamp",
    ),
    key=("customer_id", "anomaly_type"),
)
MODEL_COEFFICIENTS = Table(
    "gold",
    "model_coefficients",
    (
        "model_name string",
        "term string",
        "estimate double NULL",
        "std_error double NULL",
        "statistic double NULL",
        "p_value double NULL",
        "run_date date",
    ),
    key=("model_name", "term", "run_date"),
    partition_by="run_date",
)
MODEL_METRICS = Table(
    "gold",
    "model_metrics",
    (
        "model_name string",
        "metric_name string",
        "metric_value double NULL",
        "run_date date",
    ),
    key=("model_name", "metric_name", "run_date"),
    partition_by="run_date",
)

DIMENSIONS = (SELLERS, PRODUCTS, CUSTOMERS)
SILVER_TABLES = (ORDERS, *DIMENSIONS)
DAILY_GOLD_TABLES = (
    REVENUE_ANALYSIS,
    SELLER_ANALYSIS,
    CATEGORY_ANALYSIS,
    ANOMALY_RESULTS,
    REGRESSION_RESULTS,
)
CUSTOMER_GOLD_TABLES = (
    KPI_COUNTRY,
    KPI_MONTHLY,
    CUSTOMER_ANOMALIES,
    MODEL_COEFFICIENTS,
    MODEL_METRICS,
)
CORE_TABLES = (*SILVER_TABLES, *DAILY_GOLD_TABLES, *CUSTOMER_GOLD_TABLES)

QUARANTINED_ORDERS = Table(
    "quarantine",
    "orders",
    (
        "seq bigint",
        "batch_date date",
        *(f"{field} string NULL" for field in RECORD_FIELDS["orders"]),
        "reason string",
    ),
    key=("seq",),
    partition_by="batch_date",
)
INVOICE_CUSTOMERS = Table(
    "silver",
    "invoice_customers",
    (
        "customer_id string",
        "country string NULL",
        "total_spend decimal(18,2)",
        "purchase_frequency bigint",
        "total_quantity bigint",
        "avg_order_value decimal(18,2)",
        "unique_products bigint",
        "recency int",
        "tenure int",
        "first_purchase_date date",
        "last_purchase_date date",
        "avg_quantity_per_order decimal(18,2)",
        "avg_product_price decimal(18,2)",
        "purchase_frequency_per_month decimal(18,2)",
        "high_value_customer int",
    ),
    key=("customer_id",),
    checks=("high_value_customer IN (0, 1)",),
)
