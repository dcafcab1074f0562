"""Tests that streaming results match batch results regardless of arrival order, micro-batch boundaries and crashes."""

import os
import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starload import streaming
from starload.model.retail import FEEDS, SALES
from starload.plans.facts.sql import UNNUMBERED_FACTS_SQL
from starload.sources.inputs import BATCH_BYTES_SETTING, InputReader
from starload.sources.scratch import CHECKPOINT_SETTING
from starload.sources.warehouse import Warehouse
from starload.streaming import sql
from starload.streaming.files import build_landing_pipeline, sales_file_totals
from starload.streaming.flow import STATE_SETTINGS, MicroBatchPipeline
from starload.streaming.sales import LIVE_FACTS, build_fact_pipeline
from starload.streaming.views import LIVE_VIEWS
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    arrow,
    assert_matches_sql,
    assert_rows,
    at,
    collect_multiset,
    customer,
    product,
    make_sale,
    write_inputs,
)

SALE_RECORD = (
    "20230110,C1,P1,P1-A,O1,10.005,6.00,2,2023-01-10 00:00:00,2023-01-10 00:00:00"
)


class StreamingInputFolder:
    """An input folder with one streaming file source directory per feed."""

    def __init__(self, folder, **stored):
        self.folder, self.sent = folder, 0
        write_inputs(folder, **stored)
        for feed in FEEDS:
            (folder / f"{feed.name}.parquet").unlink()
            (folder / f"{feed.name}.parquet").mkdir()

    def send(self, **rows_by_feed):
        self.sent += 1
        for feed in FEEDS:
            if feed.name in rows_by_feed:
                arrow_table = arrow(feed.delivered, rows_by_feed[feed.name])
                pq.write_table(
                    arrow_table,
                    self.folder / f"{feed.name}.parquet" / f"{self.sent}.parquet",
                )
        return str(self.folder)


def run_batches_with_replay(spark, job, tmp_path, monkeypatch):
    """Stream the edge-case tables in three out-of-order batches.

    The second batch crashes after its commit, so Spark replays it.
    """
    tables = generate_edge_case_tables()
    feeds = {
        feed.name: random.Random(9).sample(rows := tables.pop(feed.name), len(rows))
        for feed in FEEDS
    }
    source = StreamingInputFolder(tmp_path / "in", **tables)
    commit_once = MicroBatchPipeline._commit_once

    def run_batch(batch_index):
        data_dir = source.send(
            **{name: rows[batch_index::3] for name, rows in feeds.items()}
        )
        return job(spark, data_dir, str(tmp_path / "warehouse"))

    def crash_after_commit(pipeline, batch_df, batch_id):
        commit_once(pipeline, batch_df, batch_id)
        raise InterruptedError

    first_batch_rows = collect_multiset(run_batch(0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(MicroBatchPipeline, "_commit_once", crash_after_commit)
        run_batch(1)
    return first_batch_rows, run_batch(2)


@pytest.mark.parametrize(
    "name", [name for name in streaming.__all__ if name != "stream_sales_fact_load"]
)
def test_stream_matches_batch_sql_after_replay(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    _, result_df = run_batches_with_replay(
        spark, getattr(streaming, name), tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, odd_dir, getattr(sql, f"{name.upper()}_SQL"))


def test_facts_are_written_exactly_once_with_stable_line_numbers(
    spark, odd_dir, tmp_path, monkeypatch
):
    first_batch_rows, facts_df = run_batches_with_replay(
        spark, streaming.stream_sales_fact_load, tmp_path, monkeypatch
    )
    actual_df = facts_df.drop("sales_line_number")
    assert_matches_sql(
        actual_df,
        odd_dir,
        f"SELECT {', '.join(actual_df.columns)} FROM ({UNNUMBERED_FACTS_SQL})",
    )
    assert_rows(
        facts_df.select("sales_line_number"),
        [(i + 1,) for i in range(facts_df.count())],
    )
    assert first_batch_rows < collect_multiset(facts_df)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


@pytest.mark.parametrize(
    "name",
    [
        "stream_customer_scd2",
        "stream_email_conflicts",
        "stream_product_prices",
        "stream_profile_upsert",
        "stream_sales_awaiting_customer",
    ],
)
def test_small_batch_writes_only_affected_keys_and_cleans_up_scratch(
    spark, tmp_path, warehouse_dir, name
):
    source = StreamingInputFolder(tmp_path / "in")
    scratch_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    scratch_before = set(scratch_dir.glob("table-*"))
    rows_written = []
    for keys, day in ((range(2_000), 1), (range(1_990, 2_010), 2)):
        data_dir = source.send(
            customer_load=[
                customer(
                    f"C{n}", email=str(n // 2), name=str(day), created_time=at(day)
                )
                for n in keys
            ],
            product_load=[product(f"P{n}", created_time=at(day)) for n in keys],
            sales_load=[make_sale(customer_id=f"C{n + 1_000}") for n in keys],
        )
        getattr(streaming, name)(spark, data_dir, warehouse_dir)
        rows_written.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(warehouse_dir).rglob("*.parquet")
            )
        )
    assert 20 <= rows_written[1] - rows_written[0] <= 50
    assert set(scratch_dir.glob("table-*")) == scratch_before


def test_log_compaction_bounds_size_and_keeps_latest_record(
    spark, configure, monkeypatch, tmp_path, warehouse_dir
):
    monkeypatch.setattr("starload.sources.warehouse.MERGED_AT_ONCE", 2)
    configure(BATCH_BYTES_SETTING, 1)
    source = StreamingInputFolder(tmp_path / "in")
    for day in (2, 5, 1, 4, 3):
        data_dir = source.send(
            customer_load=[customer(credit_score=day, created_time=at(day))]
        )
    streaming.stream_profile_upsert(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows(LIVE_VIEWS["live_profiles"](warehouse).select("credit_score"), [(5,)])
    (log_table,) = warehouse.tables()
    assert (
        len(warehouse.locations(log_table)) <= 2
        and warehouse.read(log_table).count() <= 2
    )


def test_crash_before_commit_causes_no_dirty_reads_or_data_loss(
    spark, configure, tmp_path, warehouse_dir
):
    configure(BATCH_BYTES_SETTING, 1)
    source = StreamingInputFolder(tmp_path / "in")
    for order_ids in ("AAB", "BC", "CA"):
        data_dir = source.send(
            sales_load=[make_sale(order_id) for order_id in order_ids]
        )
    pipeline = build_fact_pipeline(
        Warehouse(spark, warehouse_dir), InputReader(spark, data_dir).stream(SALES)
    )

    def crash_after_writing(commit, batch_df):
        pipeline.apply(commit, batch_df)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(pipeline, apply=crash_after_writing).drain()
    assert Warehouse(spark, warehouse_dir).read(LIVE_FACTS).isEmpty()
    assert_rows(
        pipeline.drain().read(LIVE_FACTS).select("order_id"), [("A",), ("B",), ("C",)]
    )
    assert pipeline.warehouse.progress("stream/sales_facts") == 2


def test_stream_preserves_commits_from_other_writers(spark, tmp_path, warehouse_dir):
    reader = InputReader(
        spark, StreamingInputFolder(tmp_path / "in").send(sales_load=[make_sale()])
    )
    pipeline = build_fact_pipeline(
        Warehouse(spark, warehouse_dir), reader.stream(SALES)
    )
    for batch_id in range(5):
        with Warehouse(spark, warehouse_dir).commit() as commit:
            commit.record_progress("other job", batch_id)
    pipeline.drain()
    warehouse = Warehouse(spark, warehouse_dir)
    assert (
        warehouse.version,
        warehouse.progress("other job"),
        warehouse.read(LIVE_FACTS).count(),
    ) == (6, 4, 1)


def test_stream_fails_instead_of_skipping_rolled_back_batches(
    spark, tmp_path, warehouse_dir
):
    source = StreamingInputFolder(tmp_path / "in")
    streaming.stream_customer_audit(
        spark, source.send(customer_load=[customer()]), warehouse_dir
    )
    Warehouse(spark, warehouse_dir).roll_back(0)
    with pytest.raises(
        StreamingQueryException, match="is at batch 1, but its warehouse at batch -1"
    ):
        streaming.stream_customer_audit(
            spark, source.send(customer_load=[customer()]), warehouse_dir
        )


def test_late_record_turns_previous_duplicate_into_scd2_version(
    spark, tmp_path, warehouse_dir
):
    source = StreamingInputFolder(tmp_path / "in")
    source.send(
        customer_load=[customer(name="A", created_time=at(day)) for day in (1, 5)]
    )
    assert (
        streaming.stream_customer_scd2(spark, str(source.folder), warehouse_dir).count()
        == 1
    )
    data_dir = source.send(customer_load=[customer(name="B", created_time=at(3))])
    history_df = streaming.stream_customer_scd2(spark, data_dir, warehouse_dir)
    assert_rows(
        history_df.select("name", "effective_end_date"),
        [("A", at(3)), ("B", at(5)), ("A", None)],
    )


def test_sale_stays_pending_until_its_customer_arrives(spark, tmp_path, warehouse_dir):
    source = StreamingInputFolder(tmp_path / "in")
    steps = [
        ({"sales_load": [make_sale(), make_sale(customer_id=None)]}, (0, 1, 1)),
        ({"customer_load": [customer(), customer()]}, (1, 0, 1)),
        ({"customer_load": [customer()], "sales_load": [make_sale()]}, (2, 0, 1)),
    ]
    for rows_by_feed, expected in steps:
        status_counts_df = streaming.stream_sales_awaiting_customer(
            spark, source.send(**rows_by_feed), warehouse_dir
        )
        assert_rows(status_counts_df, [(20230110, *expected)])


def test_file_stream_ingests_each_file_once_across_restarts(
    spark, tmp_path, warehouse_dir
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The unclosed quote is intentional.
    for name, records in {
        "good": [SALE_RECORD, SALE_RECORD],
        "bad": [SALE_RECORD, f'"{SALE_RECORD}', SALE_RECORD],
        "bare": [],
    }.items():
        (input_dir / name).write_text(
            "".join(f"{record}\n" for record in ["header", *records])
        )
        if name != "good":
            # A file moved into the directory keeps its original modification time.
            os.utime(input_dir / name, (1, 1))
        warehouse = build_landing_pipeline(
            Warehouse(spark, warehouse_dir), SALES, str(input_dir)
        ).drain()
    totals_df = sales_file_totals(warehouse).selectExpr(
        "substring_index(source_file, '/', -1)",
        "status",
        "rows_landed",
        "string(sales_value)",
    )
    assert_rows(
        totals_df,
        [
            ("good", "landed", 2, "40.04"),
            ("bad", "refused", 0, "0.00"),
            ("bare", "landed", 0, "0.00"),
        ],
    )
