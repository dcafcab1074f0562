"""Warehouse load steps that stage the three dimensions concurrently and publish them together."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from starload.model.retail import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROFILE,
    DIMENSIONS,
    STAGING_TABLES,
)
from starload.plans.dimensions.customers import merged_customers
from starload.plans.dimensions.products import merge_products
from starload.plans.dimensions.profiles import merge_profiles
from starload.plans.parallel import run_concurrently
from starload.sources.warehouse import Commit


def stage_dimensions(
    commit: Commit,
    customers: DataFrame,
    products: DataFrame,
    load_time: date | datetime,
) -> None:
    """Merge the incoming records with each dimension and write the result to its staging table."""
    run_concurrently(
        commit.spark,
        lambda: commit.replace(
            STAGING_TABLES[DIM_CUSTOMER], merged_customers(commit, customers, load_time)
        ),
        lambda: commit.replace(
            STAGING_TABLES[DIM_PROFILE], merge_profiles(commit, customers)
        ),
        lambda: commit.replace(
            STAGING_TABLES[DIM_PRODUCT], merge_products(commit, products, load_time)
        ),
    )


def publish_dimensions(commit: Commit) -> None:
    for dimension in DIMENSIONS:
        commit.publish(STAGING_TABLES[dimension], dimension)
