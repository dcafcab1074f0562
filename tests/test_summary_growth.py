"""Tests that the rows processed per task stay bounded as the stored daily summary grows."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from starload.operators.frames import union_all
from starload.operators.skew import TASK_ROWS_CONF_KEY, split_into_bounded_scans
from starload.plans.facts.summary import DAILY_SUMMARY, daily_summary_upsert
from starload.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_multiset, make_sale, write_inputs


def test_bounded_scans_read_each_row_once_with_special_characters_in_path(
    spark, configure, tmp_path
):
    configure(TASK_ROWS_CONF_KEY, 100)
    path = str(tmp_path / "50% off" / "part=b%3Ac")
    spark.range(1_100, numPartitions=11).write.parquet(path)
    df = union_all(split_into_bounded_scans(spark.read.parquet(path)))
    assert_rows(df, [(row_id,) for row_id in range(1_100)])
    assert max(collect_multiset(df.select(spark_partition_id())).values()) <= 200


def test_late_sale_rewrites_month_partition_in_bounded_tasks(
    spark, configure, monkeypatch, tmp_path, warehouse_dir
):
    configure(TASK_ROWS_CONF_KEY, 100)
    existing_df = spark.range(2_000, numPartitions=20).selectExpr(
        "20230110 AS sales_date_key", "concat('P', id) AS product_id", "1 AS line_count"
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        commit.replace(DAILY_SUMMARY, existing_df, partition_by=lit("202301"))
    rows_per_task = []
    write_parquet = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        rows_per_task.extend(
            collect_multiset(writer._df.select(spark_partition_id())).values()
        )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    summary_df = daily_summary_upsert(
        spark, write_inputs(tmp_path / "in", sales_load=[make_sale()]), warehouse_dir
    )
    assert_rows(
        summary_df.select("product_id", "line_count"),
        [(f"P{n}", 2 if n == 1 else 1) for n in range(2_000)],
    )
    assert max(rows_per_task) <= 200
