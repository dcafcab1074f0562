"""Data quality reports that summarize rule violations to help prioritize fixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from starload.functions.measures import money_total, sales_value, total
from starload.model.retail import CUSTOMERS, DIM_CUSTOMER, FEEDS, SALES
from starload.model.schema import Feed
from starload.operators.frames import create_literal_df, union_all
from starload.operators.rules import Rule, RuleCatalog, violates_any, violations
from starload.plans.feeds import union_feed_results, deduplicate_sales
from starload.sources.inputs import InputReader


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's failure rate per delivery of its feed, along with its rate in the previous delivery."""
    inputs = InputReader(spark, data_dir)
    catalog = inputs.rules()
    counts = union_feed_results(
        {
            feed: _count_failures_by_delivery(inputs.feed(feed), feed, catalog)
            for feed in FEEDS
        }
    )
    rule_window = Window.partitionBy("feed", "audit_rule_id").orderBy("load_date")
    failure_rates = counts.withColumn(
        "failure_rate", col("rows_failed") / col("rows_checked")
    )
    return failure_rates.withColumn(
        "previous_rate", lag("failure_rate").over(rule_window)
    )


def audit_review_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Sample up to `sample_size` failing customers per rule for manual review, ordered by hash for determinism."""
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    violating_customers = _find_violating_customers(
        customers, inputs.rules().checked(CUSTOMERS, customers)
    )
    sample_hash = md5(concat_ws(":", "audit_rule_id", "customer_id"))
    sample_rank = row_number().over(
        Window.partitionBy("audit_rule_id").orderBy(sample_hash, "customer_id")
    )
    # Spark also applies the rank filter before the shuffle, so each task shuffles at most `sample_size` rows per rule.
    sample = violating_customers.withColumn("pick", sample_rank).filter(
        col("pick") <= sample_size
    )
    return sample.join(
        violating_customers.groupBy("audit_rule_id").agg(
            count("*").alias("population")
        ),
        "audit_rule_id",
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer rule, aggregate the sales of the customers who violate it."""
    inputs = InputReader(spark, data_dir)
    customers = inputs.feed(CUSTOMERS)
    rules = inputs.rules().checked(CUSTOMERS, customers)
    sales_by_customer = (
        deduplicate_sales(inputs.feed(SALES))
        .groupBy("customer_id")
        .agg(count("*").alias("lines"), F.sum(sales_value()).alias("value"))
    )
    # Add one row per rule with a null customer so that rules without violations still appear in the report.
    all_rule_ids = create_literal_df(
        spark, [(rule.id,) for rule in rules], "audit_rule_id string"
    )
    at_risk_sales = union_all(
        [
            _find_violating_customers(customers, rules).join(
                sales_by_customer, "customer_id", "left"
            ),
            all_rule_ids,
        ]
    )
    return at_risk_sales.groupBy("audit_rule_id").agg(
        count("customer_id").alias("customers"),
        count("lines").alias("buyers"),
        total("lines").alias("line_count"),
        money_total("value").alias("sales_value"),
    )


def sales_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's sales row count and value by outcome: 'repeat', 'failed', 'orphan' or 'clean'.

    A sale is an orphan if its customer is not in the dimension and was not delivered on or before the sale's load date.
    """
    inputs = InputReader(spark, data_dir)
    sales = inputs.feed(SALES)
    rules = inputs.rules().checked(SALES, sales)
    aggregations = (count("*").alias("rows"), F.sum(sales_value()).alias("value"))

    all_customers = union_all(
        [
            inputs.table(DIM_CUSTOMER).withColumn("stored", lit(True)),
            inputs.feed(CUSTOMERS),
        ]
    )
    known_customers = all_customers.groupBy("customer_id").agg(
        F.max("stored").alias("stored"), F.min("load_date").alias("known_on")
    )
    outcome = (
        when(col("fails"), "failed")
        .when(
            col("customer_id").isNull()
            | col("stored")
            | (col("known_on") <= col("load_date")),
            "clean",
        )
        .otherwise("orphan")
    )
    sales_by_customer = (
        deduplicate_sales(sales)
        .groupBy("customer_id", "load_date", violates_any(rules).alias("fails"))
        .agg(*aggregations)
    )

    # Count every input row as 'repeat', then subtract each distinct line from that total and add it to its outcome.
    input_totals = (
        sales.groupBy("load_date")
        .agg(*aggregations)
        .withColumn("outcome", lit("repeat"))
    )
    adjustments = (
        sales_by_customer.join(known_customers, "customer_id", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "load_date",
            "stack(2, outcome, rows, value, 'repeat', -rows, -value) AS (outcome, rows, value)",
        )
    )
    return (
        union_all([input_totals, adjustments])
        .groupBy("load_date", "outcome")
        .agg(
            total("rows").alias("row_count"), money_total("value").alias("sales_value")
        )
        .filter("row_count > 0")
    )


def _find_violating_customers(customers: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    customers_with_id = customers.filter(col("customer_id").isNotNull())
    return (
        violations(customers_with_id, rules)
        .select("audit_rule_id", "customer_id")
        .distinct()
    )


def _count_failures_by_delivery(
    rows: DataFrame, feed: Feed, catalog: RuleCatalog
) -> DataFrame:
    failure_counts = array(
        *(
            struct(lit(rule.id), count_if(rule.broken()))
            for rule in catalog.checked(feed, rows)
        )
    )
    counts_by_delivery = rows.groupBy("load_date").agg(
        count("*").alias("rows_checked"),
        failure_counts.cast(
            "array<struct<audit_rule_id: string, rows_failed: bigint>>"
        ).alias("failures"),
    )
    counts_by_rule = counts_by_delivery.select("*", inline("failures"))
    return counts_by_rule.select(
        "load_date", "audit_rule_id", "rows_checked", "rows_failed"
    )
