"""Load the full backlog as one batch in a single atomic commit, so readers never see a partial load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starload.model.retail import (
    AUDIT_LOG,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    FEEDS,
    PRODUCTS,
    QUARANTINE_TABLES,
    SALES,
    YEAR_CLOSE_TIME,
    YEAR_END,
    YEAR_START,
)
from starload.model.schema import Feed
from starload.operators.dedup import range_partitioner
from starload.operators.frames import create_empty_df
from starload.operators.rules import RuleCatalog
from starload.plans.dimensions.customers import merged_customers
from starload.plans.dimensions.dates import write_calendar
from starload.plans.dimensions.staging import stage_and_publish
from starload.plans.facts.sales import SALES_TIME_PARTITIONING, append_backlog
from starload.plans.landing.files import land_records
from starload.plans.landing.jobs import read_pending_records
from starload.plans.parallel import run_concurrently
from starload.plans.quality.duplicates import remove_duplicates
from starload.plans.quality.quarantine import init_quarantine
from starload.plans.warehouse.dimensions import publish_dimensions, stage_dimensions
from starload.plans.warehouse.inspection import FeedAuditor
from starload.plans.warehouse.layers import create_missing_tables, count_table_rows
from starload.sources.inputs import InputReader
from starload.sources.scratch import scratch_scope
from starload.sources.warehouse import Commit, Warehouse

LOADED_TABLES = (
    AUDIT_LOG,
    *QUARANTINE_TABLES.values(),
    *DIMENSIONS,
    FACT_SALES,
    DIM_DATE,
)


@dataclass(frozen=True)
class BacklogLoad:
    """Batch load of any rows from the three feeds. Only feeds with an auditor in `inspections` are audited."""

    inspections: Mapping[Feed, FeedAuditor]

    @classmethod
    def checked(cls, spark: SparkSession, catalog: RuleCatalog) -> BacklogLoad:
        """Create a load that audits every feed. Rules are validated here, so an invalid one fails before any write."""
        return cls(
            {
                feed: FeedAuditor.prepare(
                    catalog, feed, create_empty_df(spark, feed.delivered)
                )
                for feed in FEEDS
            }
        )

    def run(
        self,
        warehouse: Warehouse,
        feeds: Mapping[Feed, DataFrame],
        load_time: datetime,
        date_range: tuple[date, date],
    ) -> DataFrame:
        """Load the feeds, write the date dimension for the inclusive `date_range`, and return row counts per table."""
        with warehouse.commit() as commit:
            tasks = (
                partial(self.apply, commit, feeds, load_time),
                partial(write_calendar, commit, *date_range),
            )
            run_concurrently(commit.spark, *tasks)
        return count_table_rows(warehouse, LOADED_TABLES, "row_count").drop("layer")

    def apply(
        self, commit: Commit, feeds: Mapping[Feed, DataFrame], load_time: datetime
    ) -> None:
        """Deduplicate and audit the feeds, merge and publish the dimensions, and append the facts."""
        create_missing_tables(commit)
        with scratch_scope():
            run_concurrently(
                commit.spark,
                partial(self._load_sales, commit, feeds[SALES]),
                partial(self._load_dimensions, commit, feeds, load_time),
            )
        publish_dimensions(commit)

    def _load_sales(self, commit: Commit, sales: DataFrame) -> None:
        deduped_df = remove_duplicates(
            commit, SALES, sales, sort_by="load_date", layout=SALES_TIME_PARTITIONING
        )
        run_concurrently(
            commit.spark,
            partial(append_backlog, commit, deduped_df),
            partial(self._inspect, commit, SALES, deduped_df),
        )

    def _load_dimensions(
        self, commit: Commit, feeds: Mapping[Feed, DataFrame], load_time: datetime
    ) -> None:
        dedup_tasks = (
            partial(self._distinct_by_key, commit, feed, feeds[feed])
            for feed in (CUSTOMERS, PRODUCTS)
        )
        customers_df, products_df = run_concurrently(commit.spark, *dedup_tasks)
        run_concurrently(
            commit.spark,
            partial(stage_dimensions, commit, customers_df, products_df, load_time),
            partial(self._inspect, commit, CUSTOMERS, customers_df),
            partial(self._inspect, commit, PRODUCTS, products_df),
        )

    def _distinct_by_key(
        self, commit: Commit, feed: Feed, rows: DataFrame
    ) -> DataFrame:
        """Deduplicate rows and cluster by key, so similar records compress well and later steps aggregate locally."""
        return remove_duplicates(
            commit,
            feed,
            rows,
            sort_by=feed.key[0],
            layout=range_partitioner(*feed.key, *feed.columns),
        )

    def _inspect(self, commit: Commit, feed: Feed, rows: DataFrame) -> None:
        if feed in self.inspections:
            self.inspections[feed].run(commit, rows)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = YEAR_CLOSE_TIME,
    first: date = YEAR_START,
    last: date = YEAR_END,
) -> DataFrame:
    """Deduplicate and audit the three feeds, quarantine failing rows, and load the dimensions and facts.

    Rules are validated before any write, failing rows are still loaded, and the job is idempotent. The date
    dimension covers `first` through `last`. Returns the row count of each target table.
    """
    inputs = InputReader(spark, data_dir)
    loader = BacklogLoad.checked(spark, inputs.rules())
    warehouse = init_quarantine(
        inputs, Warehouse(spark, warehouse_dir), CUSTOMERS
    ).start_from(inputs, *DIMENSIONS)
    return loader.run(
        warehouse, {feed: inputs.feed(feed) for feed in FEEDS}, load_time, (first, last)
    )


def customer_files_to_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    load_time: datetime = YEAR_CLOSE_TIME,
) -> DataFrame:
    """Ingest, deduplicate and audit the customer CSV files, then publish and return the customer dimension."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    auditor = FeedAuditor.prepare(
        inputs.rules(), CUSTOMERS, warehouse.read(CUSTOMERS.delivered)
    )
    with init_quarantine(inputs, warehouse, CUSTOMERS).start_from(
        inputs, DIM_CUSTOMER
    ).commit() as commit:
        land_records(
            commit, CUSTOMERS, read_pending_records(inputs, CUSTOMERS), load_time.date()
        )
        deduped_df = remove_duplicates(
            commit, CUSTOMERS, commit.read(CUSTOMERS.delivered)
        )
        run_concurrently(
            spark,
            lambda: auditor.run(commit, deduped_df),
            lambda: stage_and_publish(
                commit, DIM_CUSTOMER, merged_customers(commit, deduped_df, load_time)
            ),
        )
    return warehouse.read(DIM_CUSTOMER)
