"""DataFrame helpers for schema conformance, unions, unpivoting and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, raise_error, when
from pyspark.sql.types import StructType

from starload.functions.columns import as_text
from starload.model.schema import Table


def conform_to_schema(
    rows: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the table's columns in schema order, then append those in `keep`. Missing columns become null."""
    return rows.selectExpr(*table.select_list(rows.columns), *keep)


def conform_to_schema_strict(rows: DataFrame, table: Table) -> DataFrame:
    """Like `conform_to_schema`, but fail at execution time if a value does not fit its type, precision or length."""
    validated_columns = {}
    for field in table.pick(*(name for name in table.columns if name in rows.columns)):
        raw_value = col(field.name)
        cast_value = raw_value.try_cast(field.dtype)
        is_invalid = raw_value.isNotNull() & cast_value.isNull()
        if field.max_length is not None:
            is_invalid |= length(cast_value) > field.max_length
        error_message = lit(f"a value does not fit {table.qualified_name}.{field.name}")
        validated_columns[field.name] = when(
            is_invalid, raise_error(error_message)
        ).otherwise(cast_value)
    return conform_to_schema(rows.withColumns(validated_columns), table)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).select(), table).filter(lit(False))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python values. Using Arrow embeds it in the plan, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to (column_name, value) rows with string values, so all can be processed in a single scan."""
    string_df = rows.select(*(as_text(name).alias(name) for name in columns))
    return string_df.unpivot([], list(columns), "column_name", "value")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lost partitions are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
