"""End-to-end CLI tests, from synthetic CSV files to a query on the mart."""

import csv
import inspect

import pytest

from starload import cli
from starload.jobs import JOBS
from starload.model.retail import (
    AUDIT_LOG,
    CUSTOMER_QUARANTINE,
    CUSTOMERS,
    DIM_DATE,
    FACT_SALES,
    PRODUCTS,
    SALES,
)
from starload.sources.warehouse import Warehouse
from tests.support import collect_multiset, customer, product, make_sale, write_inbox


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.mark.parametrize("mode", [(), ("--by-delivery",)])
def test_loads_csv_files_into_mart_and_rolls_back(
    spark, command, tmp_path, warehouse_dir, mode
):
    warehouse_args = ("--warehouse", warehouse_dir)
    command("init", *warehouse_args)
    sales = [make_sale(), make_sale("O2", quantity=3)]
    for feed, rows in {
        CUSTOMERS: [customer(gender="x")],
        PRODUCTS: [product()],
        SALES: sales,
    }.items():
        with open(tmp_path / f"{feed.subject}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, feed.columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
        assert "landed" in command(
            "land",
            feed.subject,
            file.name,
            "--load-date",
            "2023-02-01",
            "--crlf",
            *warehouse_args,
        )
    landed_version = Warehouse(spark, warehouse_dir).version

    command("load", *mode, *warehouse_args)
    star_join = "sales_mart.fact_sales JOIN sales_mart.dim_customer USING (customer_id)"
    query = f"SELECT city, sum(margin) FROM {star_join} GROUP BY city"
    assert "|Town|16.00" in command("sql", query, *warehouse_args)
    warehouse = Warehouse(spark, warehouse_dir)
    assert [
        warehouse.read(table).count()
        for table in (AUDIT_LOG, CUSTOMER_QUARANTINE, DIM_DATE)
    ] == [1, 1, 365]

    command(
        "top-up",
        write_inbox(tmp_path / "late", sales=[make_sale("O3", customer_id="stranger")]),
        *warehouse_args,
    )
    assert "customer_id" in command("validate", *warehouse_args).splitlines()[3]
    command(
        "sql",
        "SELECT * FROM common_dims.dim_date",
        "--output",
        tmp_path / "days",
        *warehouse_args,
    )
    assert spark.read.parquet(str(tmp_path / "days")).count() == 365

    command("rollback", landed_version, *warehouse_args)
    assert Warehouse(spark, warehouse_dir).read(FACT_SALES).isEmpty()
    assert "fact_sales" in command("expired", 99, *warehouse_args)


def test_runs_job_by_name(spark, command, small_dir, tmp_path):
    assert len(command("jobs").splitlines()) == len(JOBS)
    command(
        "run", "required_field_gaps", "--input", small_dir, "--output", tmp_path / "out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "feed",
        "missing_columns",
        "row_count",
    ]


def test_all_job_parameters_are_configurable(spark, command, small_dir, tmp_path):
    for job in JOBS.values():
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            assert parameter.annotation.removesuffix(" | None") in cli.OPTION_TYPES
    date_range_args = ("--set", "first=2023-03-01", "--set", "last=2023-03-02")
    command(
        "run",
        "daily_sales_to_date",
        "--input",
        small_dir,
        *date_range_args,
        "--output",
        tmp_path / "out",
    )
    assert set(
        collect_multiset(spark.read.parquet(str(tmp_path / "out")), "date_key")
    ) == {(20230301,), (20230302,)}


def test_invalid_usage_exits_with_error_message(command, small_dir, warehouse_dir):
    with pytest.raises(SystemExit, match="no rules are stored"):
        command("load", "--warehouse", warehouse_dir)
    with pytest.raises(SystemExit, match="writes to no warehouse"):
        command(
            "run", "basket_pairs", "--input", small_dir, "--warehouse", warehouse_dir
        )
    for setting, message in (
        ("size=1", "takes min_baskets"),
        ("min_baskets=few", "invalid literal"),
    ):
        with pytest.raises(SystemExit, match=message):
            command("run", "basket_pairs", "--input", small_dir, "--set", setting)
