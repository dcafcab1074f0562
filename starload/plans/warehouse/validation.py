"""Validate the loaded mart against its declared constraints. Parquet does not enforce them, and loads reject no rows."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
)

from starload.functions.measures import total
from starload.model.constraints import (
    FACT_REFERENCES,
    MART_CONSTRAINTS,
    MEASURE_LIMIT,
    MEASURES,
)
from starload.model.retail import (
    DIMENSIONS,
    FACT_SALES,
    FEEDS,
    YEAR_CLOSE_TIME,
    YEAR_END,
    YEAR_START,
)
from starload.model.schema import Table
from starload.operators.checks import find_orphan_keys
from starload.operators.frames import union_all
from starload.plans.warehouse.backlog import BacklogLoad
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Snapshot, Warehouse


def loaded_mart_validation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first: date = YEAR_START,
    last: date = YEAR_END,
) -> DataFrame:
    """Load the mart without audits, with a calendar from `first` to `last`, and report constraint violations."""
    inputs = InputReader(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir).start_from(inputs, *DIMENSIONS)
    BacklogLoad(inspections={}).run(
        warehouse,
        {feed: inputs.feed(feed) for feed in FEEDS},
        YEAR_CLOSE_TIME,
        (first, last),
    )
    return validate_mart(warehouse)


def validate_mart(snapshot: Snapshot) -> DataFrame:
    """Return the number of rows checked and violations per table, column and check, without modifying the mart.

    All tables get a string 'length' check, which also reports the maximum length as `longest`. The fact and calendar
    tables get not-null ('required') and uniqueness ('key') checks. The fact table also gets measure 'precision' and
    foreign key ('reference') checks. Dimension keys and values are validated by `mart_constraint_check`.
    """
    results = [
        result_df
        for table in MART_CONSTRAINTS
        for result_df in _validate_table(snapshot, table)
    ]
    return (
        union_all(results)
        .groupBy("table_name", "column_name", "check_name")
        .agg(
            *(total(name).alias(name) for name in ("rows_checked", "violations")),
            F.max("longest").alias("longest"),
        )
    )


def _validate_table(snapshot: Snapshot, table: Table) -> Iterator[DataFrame]:
    """Yield row counts and row-level check results from one scan, then uniqueness and foreign key violation counts."""
    df = snapshot.read(table)
    constraints = MART_CONSTRAINTS[table]
    required, key = (
        ((), ()) if table in DIMENSIONS else (constraints.required, constraints.key)
    )
    measures, references = (
        (MEASURES, FACT_REFERENCES) if table == FACT_SALES else ((), {})
    )
    max_lengths = {
        field.name: field.max_length for field in table.fields if field.max_length
    }

    def build_labels(column: str, check: str) -> list[Column]:
        labels = {"table_name": table.name, "column_name": column, "check_name": check}
        return [lit(label).alias(name) for name, label in labels.items()]

    def build_check(column: str, check: str, is_violation: Column) -> Column:
        longest = F.max(length(column)) if check == "length" else lit(None).cast("int")
        metrics = (
            count("*").alias("rows_checked"),
            count_if(is_violation).alias("violations"),
            longest.alias("longest"),
        )
        return struct(*build_labels(column, check), *metrics)

    checks = array(
        *(
            build_check(name, "length", length(name) > limit)
            for name, limit in max_lengths.items()
        ),
        *(build_check(name, "required", isnull(name)) for name in required),
        *(
            build_check(name, "precision", F.abs(name) >= MEASURE_LIMIT)
            for name in measures
        ),
        *(build_check(name, "key", lit(False)) for name in key),
        *(build_check(name, "reference", lit(False)) for name in references),
    )
    yield df.agg(checks.alias("checks")).select(inline("checks"))

    for name in key:
        yield df.groupBy(name).count().select(
            *build_labels(name, "key"), (col("count") - 1).alias("violations")
        )
    for name, targets in references.items():
        parent_keys, *other_key_dfs = (
            snapshot.read(parent).select(col(column).alias(name))
            for parent, column in targets
        )
        for other_keys in other_key_dfs:
            parent_keys = parent_keys.distinct().intersect(other_keys.distinct())
        orphans = find_orphan_keys(df, parent_keys, [name], violations=count("*"))
        yield orphans.select(*build_labels(name, "reference"), "violations")
