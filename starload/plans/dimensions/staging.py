"""Shared write path for dimensions: write the new state to a staging table, then publish it in full."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.model.retail import STAGING_TABLES
from starload.model.schema import Table
from starload.sources.warehouse import Commit


def stage_and_publish(
    commit: Commit, dimension: Table, updated_df: DataFrame
) -> DataFrame:
    """Stage and publish `updated_df`, and return the dimension as written.

    `updated_df` may read from the dimension, because its existing files are not modified.
    """
    staged_df = commit.replace(STAGING_TABLES[dimension], updated_df)
    commit.publish(STAGING_TABLES[dimension], dimension)
    return staged_df
