"""Jobs that read `feed_records`, the table of CSV files pending ingestion, with one row per record."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from starload.model.retail import CUSTOMERS, FEEDS, PRODUCTS, SALES, YEAR_CLOSE_TIME
from starload.model.schema import LANDING_LAYER, Feed, Table, bigint, text
from starload.operators.frames import union_all
from starload.plans.landing.files import (
    REJECTED_RECORDS,
    validate_records,
    land_records,
)
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse

FEED_RECORDS = Table(
    LANDING_LAYER,
    "feed_records",
    (bigint("file_id"), text("feed"), bigint("record_no"), text("record_text")),
)
SCHEMA_VIOLATIONS = Table(LANDING_LAYER, "schema_misfits", REJECTED_RECORDS.fields)


def land_customer_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the customer files as typed rows, each with a hash of its key and tracked columns."""
    return land_pending_files(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), CUSTOMERS
    )


def land_product_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the product files as typed rows, preserving commas, quotes and line breaks in descriptions."""
    return land_pending_files(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), PRODUCTS
    )


def land_sales_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the sales files as typed rows, each with a hash of its product key."""
    return land_pending_files(
        InputReader(spark, data_dir), Warehouse(spark, warehouse_dir), SALES
    )


def feed_schema_misfits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which records violate their feed's schema, and why, without ingesting any files.

    The records are also written, with their raw text, to the reject table `schema_misfits`.
    """
    inputs = InputReader(spark, data_dir)
    validated_df = union_all(
        validate_records(read_pending_records(inputs, feed), feed) for feed in FEEDS
    )
    # Use a generator to avoid predicate pushdown: a pushed-down filter would repeat the validation steps per field.
    violation_array = when(
        col("reason").isNotNull(), array(struct(*SCHEMA_VIOLATIONS.columns))
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        violations = commit.replace(
            SCHEMA_VIOLATIONS, validated_df.select(inline(violation_array))
        )
    return _with_file_id(violations).select(
        "file_id", "record_no", "feed", "reason", "column_name"
    )


def read_pending_records(inputs: InputReader, feed: Feed) -> DataFrame:
    """Read the feed's pending records, using the file ID as `source_file`."""
    records = inputs.table(FEED_RECORDS).filter(col("feed") == feed.subject)
    source_file = col("file_id").cast("string").alias("source_file")
    return records.select(
        source_file, "record_no", "record_text", lit(False).alias("unclosed")
    )


def land_pending_files(
    inputs: InputReader,
    warehouse: Warehouse,
    feed: Feed,
    load_date: date = YEAR_CLOSE_TIME.date(),
) -> DataFrame:
    """Ingest the feed's pending files and return the contents of its landing table."""
    with warehouse.commit() as commit:
        land_records(commit, feed, read_pending_records(inputs, feed), load_date)
    landed_df = _with_file_id(warehouse.read(feed.landing))
    return landed_df.select("file_id", *feed.landing.columns).drop(
        "load_date", "source_file"
    )


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.withColumn("file_id", col("source_file").try_cast("bigint"))
