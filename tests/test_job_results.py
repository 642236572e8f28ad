"""End-to-end job outputs on full input datasets, checked against reference SQL and sequential runs."""

from datetime import date, timedelta

import pyarrow as pa

from stallbook.plans import sql
from stallbook.plans.catalogue import DATASETS
from stallbook.sources.inputs import INPUT_SCHEMAS
from tests import brute_force
from tests.brute_force import LeastSquares, Logistic, group_rows
from tests.samples import order, write_table
from tests.support import Tables, assert_rows_equal


def unpivot_measures(gold_table, rows, **labels):
    """Unpivot numeric and boolean columns to long format. Each label value is a column name or a literal."""
    return [
        {
            "gold_table": gold_table,
            **{label: row.get(source, source) for label, source in labels.items()},
            "measure": name,
            "value": None if value is None else float(value),
        }
        for row in rows
        for name, value in row.items()
        if name not in labels.values()
        and not name.endswith(("_date", "_name", "_type", "metric"))
    ]


def with_orders(tables, orders):
    """Return a new Tables over the same folder, with silver_orders replaced by the given orders."""
    updated_tables = Tables(tables.folder)
    updated_tables.db.register("replacement", pa.Table.from_pylist(orders))
    updated_tables.db.execute(
        "CREATE OR REPLACE VIEW silver_orders AS SELECT * FROM replacement"
    )
    return updated_tables


def test_silver_backfill_matches_sequential_daily_loads(dataset, tables):
    orders = tables.query("SELECT * FROM silver_orders")
    for partition in tables.query(
        "SELECT DISTINCT dt FROM bronze_documents ORDER BY dt"
    ):
        date_cte = f"WITH bronze_documents AS (SELECT * FROM main.bronze_documents WHERE dt = '{partition['dt']}')"
        orders = with_orders(tables, orders).query(
            f"{date_cte} SELECT * FROM ({sql.render_statement('silver_load_day')})"
        )
    expected = [
        {
            "order_date": day,
            "n_orders": len(rows),
            "n_completed": sum(row["status"] == "completed" for row in rows),
            "total_quantity": sum(row["quantity"] for row in rows),
            "total_amount": sum(row["total_amount"] for row in rows),
        }
        for (day,), rows in group_rows(orders, "order_date").items()
    ]
    assert_rows_equal(dataset("silver_backfill"), expected)


def test_history_backfill_matches_sequential_batch_loads(dataset, tables):
    stored = tables.query("SELECT * FROM silver_orders")
    accepted = tables.stated("orders_reference_check")
    loaded = with_orders(
        tables, brute_force.load_batches_sequentially(stored, accepted)
    )
    expected = loaded.query(
        f"SELECT * EXCLUDE (month_date, run_date) FROM ({sql.render_statement('kpi_monthly')})"
    )
    assert_rows_equal(dataset("history_backfill"), expected)


def test_daily_chain_stores_every_stage(dataset, tables):
    latest_batch = tables.query(
        "SELECT batch_date FROM raw_orders QUALIFY batch_date = max(batch_date) OVER ()"
    )
    accepted = group_rows(tables.stated("orders_reference_check"), "batch_date")[
        (latest_batch[0]["batch_date"],)
    ]
    orders = brute_force.load_batches_sequentially(
        tables.query("SELECT * FROM silver_orders"), accepted
    )
    loaded = with_orders(tables, orders)
    stored = {"bronze": latest_batch, "silver_orders": orders}
    for entity in ("sellers", "products", "customers"):
        loaded.db.execute(
            f"CREATE OR REPLACE VIEW silver_{entity} AS {sql.render_statement(f'{entity}_clean')}"
        )
        stored[f"silver_{entity}"] = loaded.query(f"SELECT * FROM silver_{entity}")
        stored["bronze"] += loaded.query(f"SELECT seq FROM raw_{entity}")
    profiles = loaded.stated("customer_profile")
    stored |= {
        "kpi_country": loaded.stated("kpi_country_sellers"),
        "kpi_monthly": loaded.stated("kpi_monthly"),
        "customer_anomalies": loaded.stated("customer_outliers"),
        "model_coefficients": LeastSquares(profiles).terms
        + Logistic(brute_force.train_test_split(profiles)[0]).terms,
        "model_metrics": range(11),
    }
    amount_columns = {
        "silver_orders": "total_amount",
        "kpi_country": "total_revenue",
        "kpi_monthly": "total_revenue",
    }
    amounts = {
        name: sum(row[column] for row in stored[name])
        for name, column in amount_columns.items()
    }
    expected = [
        {"table_name": name, "n_rows": len(rows), "amount": amounts.get(name)}
        for name, rows in stored.items()
    ]
    assert_rows_equal(dataset("daily_chain"), expected)


def test_bronze_landing_round_trips_every_record(dataset, tables):
    (latest,) = tables.query("SELECT max(batch_date) AS dt FROM raw_orders")
    expected = []
    for entity in ("orders", "sellers", "products", "customers"):
        for row in tables.query(f"SELECT * FROM raw_{entity}"):
            if row.pop("batch_date", latest["dt"]) == latest["dt"]:
                seq, *fields = (
                    "<null>" if value is None else value for value in row.values()
                )
                expected.append(
                    {
                        **latest,
                        "entity": entity,
                        "seq": seq,
                        "content": "|".join(fields),
                    }
                )
    assert_rows_equal(dataset("bronze_land_day"), expected)


def test_setup_creates_gold_tables_and_preserves_silver(dataset, tables):
    layers = group_rows(dataset("warehouse_setup"), "layer", "created")
    assert {layer: len(rows) for layer, rows in layers.items()} == {
        ("silver", False): 4,
        ("gold", True): 10,
    }
    assert {row["n_rows"] for row in layers["gold", True]} == {0}
    for row in layers["silver", False]:
        assert tables.query(
            f"SELECT count(*) AS n FROM silver_{row['table_name']}"
        ) == [{"n": row["n_rows"]}]


def test_daily_run_stores_the_latest_date_of_each_report(dataset, tables):
    day = tables.stated("order_calendar")[-1]["day"]

    def get_latest_day_rows(name):
        return [row for row in tables.stated(name) if row["order_date"] == day]

    regression = dataset("amount_quantity_regression")
    expected = [
        *unpivot_measures(
            "revenue_analysis", get_latest_day_rows("daily_revenue"), item="all"
        ),
        *unpivot_measures(
            "seller_analysis",
            get_latest_day_rows("seller_daily_ranking"),
            item="seller_id",
        ),
        *unpivot_measures(
            "category_analysis",
            get_latest_day_rows("category_daily_revenue"),
            item="category",
        ),
        *unpivot_measures(
            "anomaly_results", get_latest_day_rows("judged_sale_days"), item="seller_id"
        ),
        *unpivot_measures("regression_results", regression, item="variable"),
    ]
    assert_rows_equal(
        dataset("gold_daily_run"), [{"order_date": day, **row} for row in expected]
    )


def test_daily_backfill_stores_every_date_of_each_report(dataset, tables):
    sellers, categories, anomaly_results = (
        group_rows(tables.stated(name), "order_date")
        for name in (
            "seller_daily_ranking",
            "category_daily_revenue",
            "judged_sale_days",
        )
    )
    regressions = group_rows(
        tables.stated("amount_quantity_regression_history"), "analysis_date"
    )
    expected = [
        {
            **{
                name: revenue[name]
                for name in ("order_date", "total_orders", "total_revenue")
            },
            "n_sellers": len(sellers[day]),
            "n_categories": len(categories[day]),
            "n_anomalies": sum(row["is_anomaly"] for row in anomaly_results[day]),
            "top_seller_id": next(
                (row["seller_id"] for row in sellers[day] if row["rank"] == 1), None
            ),
            "slope": regressions[day][0]["slope"],
        }
        for day, (revenue,) in group_rows(
            tables.stated("daily_revenue"), "order_date"
        ).items()
    ]
    assert_rows_equal(dataset("gold_daily_backfill"), expected)


def test_customer_run_stores_each_report(dataset, tables):
    stored = group_rows(dataset("gold_customer_run"), "gold_table")
    assert len(stored) == 5

    def assert_table_matches(table, rows, item, detail="", tolerance=0.0):
        assert_rows_equal(
            stored[(table,)],
            unpivot_measures(table, rows, item=item, detail=detail),
            absolute=tolerance,
        )

    assert_table_matches("kpi_country", tables.stated("kpi_country_sellers"), "country")
    assert_table_matches("kpi_monthly", tables.stated("kpi_monthly"), "year_month")
    assert_table_matches(
        "customer_anomalies",
        tables.stated("customer_outliers"),
        "customer_id",
        "anomaly_type",
        0.0050001,
    )
    coefficients = dataset("spend_model_coefficients") + dataset(
        "high_value_model_coefficients"
    )
    assert_table_matches(
        "model_coefficients", coefficients, "model_name", "term", 5.1e-7
    )
    metrics = dataset("spend_model_metrics") + dataset("high_value_model_metrics")
    assert_table_matches("model_metrics", metrics, "model_name", "metric_name", 5.1e-7)


def test_model_history_and_cards_match_separate_weekly_runs(dataset, tables):
    latest = tables.stated("order_calendar")[-1]["day"]
    expected = []
    for run_date in (latest - timedelta(days) for days in (14, 7, 0)):
        orders_to_date = tables.query(
            f"SELECT * FROM silver_orders WHERE order_date <= '{run_date}'"
        )
        profiles = with_orders(tables, orders_to_date).stated("customer_profile")
        train, test = brute_force.train_test_split(profiles)
        spend = LeastSquares(profiles)
        high_value = Logistic(train)
        holdout_metrics = {
            "n_train": len(train),
            "n_test": len(test),
            **high_value.quality(test),
        }
        for model, metrics in (
            ("linear_total_spend", spend.metrics()),
            ("logistic_high_value", holdout_metrics),
        ):
            expected += [
                {
                    "run_date": run_date,
                    "model_name": model,
                    "metric_name": name,
                    "metric_value": round(value, 6),
                }
                for name, value in metrics.items()
            ]
    assert_rows_equal(dataset("model_results_history"), expected, absolute=1.1e-6)

    cards = {
        "run_date": latest,
        "auc": round(holdout_metrics["auc"], 3),
        "r_squared": round(spend.r_squared, 3),
        "rmse": round(spend.rmse, 2),
        "n_coefficients": len(spend.terms) + len(high_value.terms),
    }
    assert_rows_equal(dataset("dashboard_model_cards"), [cards])


def test_failed_publish_keeps_old_rows_and_retry_replaces_them(dataset, tables):
    latest_month_sql = "SELECT date_trunc('month', max(order_date)) FROM silver_orders"
    old = with_orders(
        tables,
        tables.query(
            f"SELECT * FROM silver_orders WHERE order_date < ({latest_month_sql})"
        ),
    )
    gold_sql = f"""
        SELECT 'kpi_country' AS gold_table, country AS item, '' AS detail, total_revenue::DOUBLE AS amount
        FROM ({sql.render_statement("kpi_country_sellers")})
        UNION ALL SELECT 'kpi_monthly', year_month, '', total_revenue FROM ({sql.render_statement("kpi_monthly")})
        UNION ALL SELECT 'customer_anomalies', customer_id, anomaly_type, metric_value
        FROM ({sql.render_statement("customer_outliers")})
    """
    expected = [
        {"attempt": n, **row}
        for n, snapshot in enumerate((old, old, tables), 1)
        for row in snapshot.query(gold_sql)
    ]
    assert_rows_equal(dataset("gold_replace_recovery"), expected, absolute=0.0050001)


def test_anomaly_listing_assigns_row_numbers_to_stored_outliers(dataset, tables):
    rows = dataset("dashboard_anomaly_listing")
    assert len({row.pop("detected_at") for row in rows} - {None}) == 1
    outliers = sorted(
        tables.stated("customer_outliers"),
        key=lambda row: (row["customer_id"], row["anomaly_type"]),
    )
    assert_rows_equal(
        rows,
        [{"position": n, **row} for n, row in enumerate(outliers, 1)],
        absolute=0.0050001,
    )


def test_model_listings_sort_latest_run_first(dataset):
    listings = group_rows(dataset("dashboard_model_listings"), "listing")
    for rows in listings.values():
        rows.sort(
            key=lambda row: (
                -row["run_date"].toordinal(),
                row["model_name"],
                row["item"],
            )
        )
        assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
        assert all(
            row["is_latest"] == (row["run_date"] == rows[0]["run_date"]) for row in rows
        )

    def select_columns(rows, *columns, **aliases):
        return [
            {name: row[aliases.get(name, name)] for name in (*columns, *aliases)}
            for row in rows
        ]

    metrics = select_columns(
        listings["model_metrics",],
        "run_date",
        "model_name",
        metric_name="item",
        metric_value="value",
    )
    assert_rows_equal(metrics, dataset("model_results_history"), absolute=1.1e-6)
    common_columns = ("model_name", "std_error", "statistic", "p_value")
    latest = [row for row in listings["model_coefficients",] if row["is_latest"]]
    coefficients = dataset("spend_model_coefficients") + dataset(
        "high_value_model_coefficients"
    )
    expected = select_columns(
        coefficients, *common_columns, item="term", value="estimate"
    )
    assert_rows_equal(
        select_columns(latest, *common_columns, "item", "value"),
        expected,
        absolute=1.1e-6,
    )


def test_analysis_chain_matches_reporting_after_each_load(dataset, tables):
    orders = tables.query("SELECT * FROM silver_orders")
    expected = []
    stored = group_rows(dataset("daily_analysis_chain"), "gold_table")
    for partition in tables.query(
        "SELECT DISTINCT dt FROM bronze_documents ORDER BY dt"
    ):
        day, previous_orders = partition["dt"], orders
        date_cte = f"WITH bronze_documents AS (SELECT * FROM main.bronze_documents WHERE dt = '{day}')"
        orders = with_orders(tables, previous_orders).query(
            f"{date_cte} SELECT * FROM ({sql.render_statement('silver_load_day')})"
        )
        if group_rows(orders, "order_id") != group_rows(previous_orders, "order_id"):
            anomaly_results = group_rows(
                with_orders(tables, orders).stated("judged_sale_days"), "order_date"
            )[
                day,
            ]
            expected += [
                {"order_date": day, **row}
                for row in unpivot_measures(
                    "anomaly_results", anomaly_results, item="seller_id"
                )
            ]
    assert len(stored) == 5
    assert_rows_equal(stored["anomaly_results",], expected)


def test_seller_history_matches_cleaned_snapshot_on_each_date(dataset, tables):
    versions = group_rows(dataset("dimension_history"), "entity")
    assert len(versions) == 3
    fields = ("name", "country", "joined_date")
    select_list = ", ".join(
        f"r ->> '{name}' AS {name}" for name in ("seller_id", *fields)
    )
    for (day,) in group_rows(tables.query("SELECT dt FROM bronze_documents"), "dt"):
        snapshot = tables.query(f"""
            WITH raw_sellers AS (
                SELECT [doc_id, place] AS seq, {select_list}
                FROM (SELECT doc_id, unnest(list) AS r, generate_subscripts(list, 1) AS place
                      FROM (SELECT doc_id, json_extract(doc, '$.sellers[*]') AS list
                            FROM ({sql.render_statement("readable_documents")}) WHERE dt = '{day}'))
            ) SELECT * FROM ({sql.render_statement("sellers_clean")})
            """)
        active_versions = [
            row
            for row in versions["sellers",]
            if row["valid_from"] <= day < (row["valid_to"] or date.max)
        ]
        sellers = [
            {"seller_id": row["member_id"], **{name: row[name] for name in fields}}
            for row in active_versions
        ]
        if snapshot:
            assert_rows_equal(sellers, snapshot)


def test_jobs_are_noops_on_empty_input(spark, tmp_path):
    for name, orders in (("stocked", [order(1)]), ("empty", [])):
        (tmp_path / name).mkdir()
        for table in INPUT_SCHEMAS:
            write_table(
                tmp_path / name / f"{table}.parquet",
                table,
                orders if table == "silver_orders" else [],
            )

    def collect_dataset(name, folder):
        return DATASETS[name](spark, str(tmp_path / folder)).collect()

    assert collect_dataset("silver_backfill", "stocked") == [
        (date(2026, 4, 1), 1, 1, 1, 10)
    ]
    assert collect_dataset("history_backfill", "stocked") == [("2026-04", 1, 1, 10)]
    assert collect_dataset("dashboard_model_cards", "empty") == [
        (None, None, None, None, 0)
    ]
    listings = (
        "model_results_history",
        "dashboard_model_listings",
        "dashboard_anomaly_listing",
    )
    for name in (
        *listings,
        "daily_analysis_chain",
        "dimension_history",
        "gold_replace_recovery",
    ):
        assert collect_dataset(name, "empty") == []
