"""Incremental loads that process one delivery at a time and resume from the last commit after any interruption."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starload.model.retail import (
    AUDIT_LOG,
    CUSTOMERS,
    DIMENSIONS,
    FACT_SALES,
    FEEDS,
    PRODUCTS,
    SALES,
)
from starload.model.schema import Feed
from starload.operators.frames import create_literal_df
from starload.operators.rules import RuleCatalog, failing_rows
from starload.plans.deliveries import (
    DeliveryCheckpoint,
    read_delivery,
    split_by_delivery,
)
from starload.plans.facts.sales import STAGED_FACTS, stage_new_lines
from starload.plans.parallel import run_concurrently
from starload.plans.quality.audit_log import log_violations
from starload.plans.quality.audits import audit_rows
from starload.plans.warehouse.dimensions import publish_dimensions, stage_dimensions
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Snapshot, Warehouse

COMPLETE_DELIVERIES_KEY = "complete_deliveries"
UNFINISHED_BATCH_KEY = "unfinished_batch"
STAGED_BACKLOG_KEY = "staged_backlog"


class DeliveryLoader:
    """Loads the deliveries in `feeds` that are not yet marked complete in the warehouse, oldest first.

    Each delivery takes two commits. The first writes its audit log and fact rows. The second publishes the dimensions
    and marks it complete. A delivery interrupted between the two is rewritten, replacing only its own rows. If
    `quarantine` is set, the first commit also quarantines the rows it logs.

    Late-arriving rows for a completed delivery trigger a reload of it and all later ones, which adds only new rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feeds: Mapping[Feed, DataFrame],
        catalog: RuleCatalog,
        quarantine: bool = False,
    ):
        self.warehouse = warehouse
        self.feeds = feeds
        self.rules = {feed: catalog.checked(feed, df) for feed, df in feeds.items()}
        self.quarantine = quarantine
        self.ledger = DeliveryCheckpoint("loaded_deliveries")

    def run(self) -> list[date]:
        """Load all pending deliveries and return their dates."""
        pending = self.stage_pending()
        for delivery in pending:
            self.load(delivery)
        return pending

    def stage_pending(self) -> list[date]:
        """Deduplicate pending rows and partition them by delivery, so no delivery has to scan the whole backlog.

        Data staged by an interrupted run is reused unless the feeds, rules or tables have changed since.
        """
        with self.warehouse.commit() as commit:
            pending = self.ledger.open_pending(commit, *self.feeds.values())
            is_staged = commit.progress(STAGED_BACKLOG_KEY) == self._stage_fingerprint(
                commit
            )
            unfinished_batch_id = commit.progress(UNFINISHED_BATCH_KEY) or ""
            if unfinished_batch_id.startswith(tuple(map(date.isoformat, pending))):
                commit.clear(FACT_SALES, batch=unfinished_batch_id)
                commit.clear(AUDIT_LOG, batch=unfinished_batch_id)
            if not is_staged:
                self._stage(commit, pending)
            commit.record_progress(STAGED_BACKLOG_KEY, self._stage_fingerprint(commit))
        return pending

    def load(self, delivery: date) -> None:
        self.write(delivery)
        self.publish(delivery)

    def write(self, delivery: date) -> None:
        """Write the audit log and fact rows for a staged delivery, and stage the updated dimensions."""
        with self.warehouse.commit() as commit:
            feed_dfs = {
                feed: read_delivery(commit, feed.working_copy, delivery)
                for feed in FEEDS
            }
            batch_id = f"{delivery}/{self.warehouse.version}"
            log_fn = partial(log_violations, delivery=delivery, batch=batch_id)
            audit_fn = partial(audit_rows, log=log_fn) if self.quarantine else log_fn
            STAGED_FACTS.append(commit, delivery, batch_id)
            run_concurrently(
                commit.spark,
                partial(
                    stage_dimensions,
                    commit,
                    feed_dfs[CUSTOMERS],
                    feed_dfs[PRODUCTS],
                    delivery,
                ),
                *(
                    partial(audit_fn, commit, feed, feed_dfs[feed], self.rules[feed])
                    for feed in FEEDS
                ),
            )
            commit.record_progress(UNFINISHED_BATCH_KEY, batch_id)
            commit.record_progress(STAGED_BACKLOG_KEY, self._stage_fingerprint(commit))

    def publish(self, delivery: date) -> None:
        """Publish the dimensions staged by `write`, record their row counts, and mark the delivery complete."""
        with self.warehouse.commit() as commit:
            publish_dimensions(commit)
            row_counts = run_concurrently(
                commit.spark,
                *(commit.read(dimension).count for dimension in DIMENSIONS),
            )
            commit.record_progress(
                COMPLETE_DELIVERIES_KEY,
                {
                    **commit.progress(COMPLETE_DELIVERIES_KEY, {}),
                    delivery.isoformat(): row_counts,
                },
            )
            self.ledger.record(commit, delivery)
            commit.record_progress(UNFINISHED_BATCH_KEY, None)

    def _stage(self, commit: Commit, pending: list[date]) -> None:
        backlog_dfs = {
            feed: df.filter(col("load_date").isin(pending))
            for feed, df in self.feeds.items()
        }
        # Facts have their own staging table, so the sales working copy only needs the failing rows for the audit log.
        working_dfs = {
            **backlog_dfs,
            SALES: failing_rows(backlog_dfs[SALES], self.rules[SALES]),
        }
        partition_tasks = (
            partial(split_by_delivery, commit, feed.working_copy, df.distinct())
            for feed, df in working_dfs.items()
        )
        run_concurrently(
            commit.spark,
            partial(stage_new_lines, commit, backlog_dfs[SALES]),
            *partition_tasks,
        )

    def _stage_fingerprint(self, snapshot: Snapshot) -> str:
        """Hash the staged state and its dependencies. Files are immutable, so paths identify a table's contents."""
        tables = (
            FACT_SALES,
            STAGED_FACTS.stage,
            *(feed.working_copy for feed in self.feeds),
        )
        state = (
            self.ledger.checksums,
            self.rules[SALES],
            [snapshot.locations(table) for table in tables],
        )
        return sha256(repr(state).encode()).hexdigest()


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate a failure during the last delivery, resume in a new run, and return a per-delivery report."""
    inputs = InputReader(spark, data_dir)
    feeds = {feed: inputs.feed(feed) for feed in FEEDS}
    catalog = inputs.rules()

    interrupted_loader = DeliveryLoader(Warehouse(spark, warehouse_dir), feeds, catalog)
    interrupted_loader.warehouse.start_from(inputs, *DIMENSIONS)
    pending = interrupted_loader.stage_pending()
    for delivery in pending[:-1]:
        interrupted_loader.load(delivery)
    if pending:
        interrupted_loader.write(pending[-1])

    reopened_warehouse = Warehouse(spark, interrupted_loader.warehouse.root)
    DeliveryLoader(reopened_warehouse, feeds, catalog).run()
    return delivery_report(reopened_warehouse)


def delivery_report(snapshot: Snapshot) -> DataFrame:
    """Return each completed delivery's audit log and fact row counts, and the dimension row counts it published."""
    completed_deliveries = [
        (date.fromisoformat(delivery), *row_counts)
        for delivery, row_counts in snapshot.progress(
            COMPLETE_DELIVERIES_KEY, {}
        ).items()
    ]
    report_df = create_literal_df(
        snapshot.spark,
        completed_deliveries,
        "load_date date, customer_versions bigint, profiles bigint, products bigint",
    )
    for table, count_column in ((AUDIT_LOG, "log_rows"), (FACT_SALES, "fact_rows")):
        counts_df = (
            snapshot.read(table)
            .groupBy("load_date")
            .agg(count("*").alias(count_column))
        )
        report_df = report_df.join(counts_df, "load_date", "left").fillna(
            0, [count_column]
        )
    return report_df.select(
        "load_date",
        "log_rows",
        "fact_rows",
        "customer_versions",
        "profiles",
        "products",
    )
