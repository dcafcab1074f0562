"""Feed transformations shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starload.functions.address import parse_address
from starload.functions.columns import none_null
from starload.functions.hashing import key_hash
from starload.model.retail import (
    CUSTOMER_TRACKED_COLUMNS,
    CUSTOMERS,
    DIM_CUSTOMER,
    PRODUCTS,
    SALES,
    SALES_PRODUCT_KEY,
)
from starload.model.schema import Feed
from starload.operators.dedup import (
    Partitioner,
    drop_duplicates,
    max_per_key,
    grouped_by,
)
from starload.operators.frames import union_all
from starload.operators.skew import SALT_COLUMN, HotKeys
from starload.sources.inputs import InputReader


def union_feed_results(results: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed results, adding the feed name as the first column."""
    return union_all(
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in results.items()
    )


def fingerprint(feed: Feed) -> Column:
    """Return the landing table's hash column: key and tracked columns for customers, or the product key for sales."""
    address_columns = parse_address()
    hash_columns = {
        CUSTOMERS: (*CUSTOMERS.key, *CUSTOMER_TRACKED_COLUMNS),
        SALES: SALES_PRODUCT_KEY,
    }[feed]
    return key_hash(*(address_columns.get(name, name) for name in hash_columns))


def with_address_columns(customers: DataFrame) -> DataFrame:
    """Add city, state, country and zipcode columns parsed from the customer address."""
    return customers.withColumns(parse_address())


def deduplicate_sales(
    sales: DataFrame, partitioner: Partitioner | None = None
) -> DataFrame:
    """Deduplicate sale lines, keeping the earliest load date for each."""
    dedup_columns = (
        [*SALES.columns, SALT_COLUMN] if SALT_COLUMN in sales.columns else SALES.columns
    )
    return drop_duplicates(
        sales.select(*dedup_columns, "load_date"), dedup_columns, partitioner
    ).drop("copies")


def deduplicate_and_partition_sales(sales: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Salt, partition and deduplicate sales so that a later join or window on `hot_keys` reuses the same shuffle."""
    return deduplicate_sales(
        hot_keys.salted(sales, SALES.columns), grouped_by(*hot_keys.placement)
    )


def price_points(products: DataFrame) -> DataFrame:
    """Return the highest list price per product and timestamp, ignoring incomplete revisions."""
    complete_df = products.filter(none_null([*PRODUCTS.key, "price", "created_time"]))
    return max_per_key(complete_df, [*PRODUCTS.key, "created_time"], ["price"])


def customer_records(inputs: InputReader) -> DataFrame:
    """Union stored customer versions and feed records, adding their effective time (`dated`) and a `stored` flag."""
    stored_df = inputs.table(DIM_CUSTOMER).withColumns(
        {"dated": col("effective_start_date"), "stored": lit(True)}
    )
    incoming_df = with_address_columns(inputs.feed(CUSTOMERS)).withColumns(
        {"dated": col("created_time"), "stored": lit(False)}
    )
    records = union_all([stored_df, incoming_df]).select(
        "customer_id", "dated", "stored", *CUSTOMER_TRACKED_COLUMNS, "load_date"
    )
    return records.filter(none_null(["customer_id", "dated"]))
