"""Tests for the CLI commands, in typical adoption order. The shop data is synthetic."""

import re
from pathlib import Path

import pytest

from stallbook import cli
from stallbook.jobs import dashboard, gold_customers, member_history
from stallbook.plans.catalogue import DATASETS
from stallbook.sources import schemas
from stallbook.sources.inputs import InputFolder
from stallbook.streaming.metrics import INVOICE_MONTHS
from tests.samples import (
    RUN_DATE,
    day,
    make_document,
    master_lists,
    make_order_record,
    write_edge_case_shop,
    write_table,
)
from tests.support import Tables, assert_rows_equal, collect_values


@pytest.fixture
def run(spark, warehouse):
    return lambda command: cli.main(
        [*command.split(), "--warehouse", warehouse.root], spark
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("shop"))


@pytest.mark.filterwarnings("ignore::stallbook.errors.ModelWarning")
def test_commands_populate_all_tables(run, warehouse, shop):
    input_option = f"--input {shop}"
    run_date_option = f"--run-date {RUN_DATE}"
    commands = [
        "setup",
        f"import-silver {input_option}",
        f"history {input_option} --start {day(34)} --end {day(44)} {run_date_option}",
        f"load --date {day(35)} {run_date_option}",
        f"land {input_option} --date {day(45)}",
        f"load --date {day(45)} {run_date_option}",
        f"load-range --start {day(34)} --end {day(45)} {run_date_option}",
        f"daily {input_option} --date {day(46)} {run_date_option}",
        f"gold-range --start {day(24)} --end {day(45)}",
        f"gold-day --date {day(46)}",
        f"correct {input_option} {run_date_option}",
        f"upsert {input_option} {run_date_option}",
        f"refresh-dimensions {input_option}",
        f"quarantine {input_option} {run_date_option}",
        f"gold-customers {run_date_option}",
        f"invoice-customers {input_option}",
        f"dashboard --from {day(30)} --category Garden",
        f"stream invoice-months {input_option}",
    ]
    for command in commands:
        assert run(command) == 0, command
    extra_tables = (
        schemas.QUARANTINED_ORDERS,
        schemas.INVOICE_CUSTOMERS,
        *dashboard.TABLES,
        INVOICE_MONTHS,
    )
    assert [
        str(table)
        for table in (*schemas.CORE_TABLES, *extra_tables)
        if warehouse.read(table).isEmpty()
    ] == []


def test_load_ingests_daily_json_and_fails_on_missing_date(run, warehouse, tmp_path):
    partition_dir = tmp_path / "documents" / f"dt={day(1)}"
    partition_dir.mkdir(parents=True)
    body = make_document(0, 1, [make_order_record("a")], **master_lists())["body"]
    (partition_dir / "data.json").write_text(body.replace(", ", ",\n"))
    options = f"--documents {partition_dir.parent} --run-date {RUN_DATE}"
    assert run(f"load --date {day(1)} {options}") == 0
    assert run(f"load --date {day(2)} {options}") == 1
    assert collect_values(warehouse.read(schemas.ORDERS), "order_id") == ["a"]


def test_analyses_documents_and_lists_replaced_history_as_unused(
    run, warehouse, tmp_path, capsys
):
    docs = [make_document(1, 1, [make_order_record("a")], **master_lists())]
    write_table(tmp_path / "bronze_documents.parquet", "bronze_documents", docs)
    assert (
        run(
            f"analyse --input {tmp_path} --start {day(1)} --end {day(2)} --run-date {RUN_DATE}"
        )
        == 0
    )
    assert collect_values(
        warehouse.read(schemas.REVENUE_ANALYSIS), "total_revenue"
    ) == [10]

    assert run(f"dimension-history --input {tmp_path}") == 0
    replaced_folders = warehouse.folders(member_history.DIMENSION_HISTORY)
    assert run(f"dimension-history --input {tmp_path} --since {day(1)}") == 0
    assert run("unused") == 0
    assert capsys.readouterr().out.split() == sorted(replaced_folders.values())


def test_stored_tables_can_be_listed_and_queried(spark, run, warehouse, shop, capsys):
    inputs = InputFolder(spark, str(shop))
    gold_customers.store_kpis(warehouse, inputs.orders, inputs.sellers, RUN_DATE)
    assert run("listing kpi_country") == 0
    revenues = [
        float(line.split("|")[3])
        for line in capsys.readouterr().out.splitlines()
        if str(RUN_DATE) in line
    ]
    assert len(revenues) == 4
    assert revenues == sorted(revenues, reverse=True)
    assert (
        cli.main(
            [
                "sql",
                "SELECT sum(n_orders) FROM gold_kpi_monthly",
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert f"|{inputs.orders.count()} " in capsys.readouterr().out


def test_dataset_command_writes_parquet(spark, shop, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        cli.main(
            ["dataset", "daily_revenue", "--input", str(shop), "--output", output_path],
            spark,
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), Tables(shop).stated("daily_revenue")
    )


def test_reversed_date_range_is_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"gold-range --start {day(2)} --end {day(1)}")
    assert "after the end date" in capsys.readouterr().err


def test_documentation_lists_all_datasets():
    markdown = (Path(__file__).parents[1] / "docs" / "datasets.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(DATASETS)
