"""Check that large-table code paths return the same rows with bounded task sizes and few shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id, xxhash64

from starload.model.retail import DIM_PROFILE
from starload.operators.dedup import drop_duplicates, find_new_distinct_rows
from starload.plans import facts, learning, quality, warehouse
from starload.plans.deliveries import DeliveryCheckpoint
from starload.plans.warehouse.top_up import warehouse_top_up
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse
from tests.support import (
    MARCH,
    assert_rows,
    collect_multiset,
    customer,
    make_sale,
    write_inbox,
    write_inputs,
)


@pytest.fixture
def small_tasks(configure, hot_keys):
    """Set the task size to 100 rows and disable automatic broadcast joins."""
    configure("spark.starload.taskRows", 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return written_dfs


def get_shuffle_partitionings(*dfs):
    """Return the partitioning of each shuffle exchange in the DataFrames' physical plans."""
    plans = "\n".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    return re.findall(r"\bExchange (\w+partitioning.*)", plans)


def test_deduplicates_with_bounded_partition_size(spark, small_tasks):
    df = spark.range(4_000).selectExpr(
        "if(id < 2000, id % 1500, NULL) AS line", "id AS arrival"
    )
    deduplicated_df = drop_duplicates(df, ["line"])
    assert_rows(
        deduplicated_df,
        [
            (None, 2_000, 2_000),
            *((line, line, 2 if line < 500 else 1) for line in range(1_500)),
        ],
    )
    assert (
        max(collect_multiset(deduplicated_df.select(spark_partition_id())).values())
        <= 100
    )
    new_rows_df = find_new_distinct_rows(
        df, df.filter("line >= 10"), ["line"], "arrival"
    )
    assert_rows(new_rows_df, [(None, 2_000), *((line, line) for line in range(10))])


def test_anomaly_scores_are_unchanged_with_small_tasks_and_need_no_extra_shuffle(
    spark, odd_dir, request
):
    expected = collect_multiset(learning.sales_anomaly_scores(spark, odd_dir))
    request.getfixturevalue("small_tasks")
    scores_df = learning.sales_anomaly_scores(spark, odd_dir)
    assert get_shuffle_partitionings(scores_df) == []
    assert collect_multiset(scores_df) == expected


def test_late_arriving_sale_merges_only_with_matching_summary_row(
    spark, tmp_path, monkeypatch
):
    original_add_up = facts.summary._add_up
    merged_keys = []

    def add_up_spy(existing_df, increments_df):
        merged_keys.extend(collect_multiset(existing_df, "product_id").elements())
        return original_add_up(existing_df, increments_df)

    monkeypatch.setattr(facts.summary, "_add_up", add_up_spy)
    sales = [
        *(make_sale(product_id=product_id) for product_id in ("P1", "P2", None)),
        make_sale("late", product_id=None, load_date=MARCH),
    ]
    summary_df = facts.daily_summary_upsert(
        spark, write_inputs(tmp_path, sales_load=sales)
    )
    assert_rows(
        summary_df.select("product_id", "line_count"), [("P1", 1), ("P2", 1), (None, 2)]
    )
    assert merged_keys == [(None,)]


def test_load_by_delivery_does_not_reshuffle_numbered_facts_or_conflicting_versions(
    spark, tmp_path, written
):
    data_dir = write_inputs(
        tmp_path,
        sales_load=[make_sale(), make_sale()],
        customer_load=[customer(), customer(name="Rival")],
    )
    report_df = warehouse.warehouse_load_restart(spark, data_dir)
    assert_rows(report_df.select("fact_rows", "customer_versions"), [(1, 1)])
    assert not any(
        "_label" in shuffle or "effective_start_date" in shuffle
        for shuffle in get_shuffle_partitionings(*written)
    )


def test_delivery_checksum_is_exact_sum_of_row_hashes(spark, warehouse_dir):
    df = spark.range(1_000).withColumn("load_date", lit(MARCH))
    checkpoint = DeliveryCheckpoint("loaded")
    with Warehouse(spark, warehouse_dir).commit() as commit:
        checkpoint.record(commit, *checkpoint.open_pending(commit, df))
    expected = sum(row[0] for row in df.select(xxhash64(*df.columns)).collect())
    assert commit.progress("loaded") == {str(MARCH): f"1000:{expected}"}


def test_top_up_compares_dimensions_without_shuffling_attribute_columns(
    spark, tmp_path, warehouse_dir
):
    inputs = InputReader(
        spark,
        write_inputs(
            tmp_path / "in", dim_customer_profile=[customer(), *[customer("C2")] * 3]
        ),
    )
    inbox = write_inbox(tmp_path / "inbox", customer=[customer(credit_score=None)])
    seeded_warehouse = Warehouse(spark, warehouse_dir).start_from(inputs, DIM_PROFILE)
    report_df = warehouse_top_up(seeded_warehouse, inbox, inputs.rules(), MARCH)
    assert not any(
        "credit_score" in shuffle for shuffle in get_shuffle_partitionings(report_df)
    )
    assert_rows(
        report_df.filter("rows_replaced > 0"), [("dim_customer_profile", 4, 2, 3)]
    )


@pytest.mark.parametrize("chosen, used", [(None, "zstd"), ("snappy", "snappy")])
def test_compression_defaults_to_zstd_unless_configured(
    spark, configure, warehouse_dir, chosen, used
):
    if chosen:
        configure("spark.sql.parquet.compression.codec", chosen)
    with Warehouse(spark, warehouse_dir).commit() as commit:
        (file_path,) = commit.replace(
            DIM_PROFILE, spark.range(1, numPartitions=1)
        ).inputFiles()
    assert file_path.endswith(f".{used}.parquet")


@pytest.mark.parametrize("lines", [400, 4_000])
def test_sales_dedup_partition_size_stays_bounded_as_feed_grows(
    spark, tmp_path, small_tasks, written, lines
):
    sales = [make_sale(f"O{i}") for i in range(lines)]
    deduplicated_df = quality.dedup_sales_feed(
        spark,
        write_inputs(tmp_path, sales_load=[*sales, *[make_sale("again")] * lines]),
    )
    assert collect_multiset(deduplicated_df, "copies") == {(1,): lines, (lines,): 1}
    assert (
        max(collect_multiset(written[0].select(spark_partition_id())).values()) <= 100
    )
