"""Customer record linkage for matches that the exact duplicate and email checks miss."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lower,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from starload.model.retail import CUSTOMERS
from starload.operators.components import connected_components
from starload.operators.frames import union_all
from starload.operators.rules import violates_any
from starload.operators.similarity import find_similar_texts
from starload.operators.skew import salted_join, tiled_join
from starload.plans.feeds import with_address_columns
from starload.sources.inputs import InputReader
from starload.sources.scratch import materialize

# Placeholders that the shop enters when a customer provides no email or birth date.
PLACEHOLDER_EMAIL = "none@shop.example"
PLACEHOLDER_DOB = date(1970, 1, 1)

BLOCKING_KEY = ["dob", "zipcode"]


def similar_customer_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find customer pairs with the same birth date and zipcode whose lowercased names are within `max_edits` edits."""
    records = with_address_columns(InputReader(spark, data_dir).feed(CUSTOMERS))
    customers = materialize(
        records.select(
            "customer_id", "dob", "zipcode", lower(trim("name")).alias("name")
        )
        .filter(
            "customer_id != '' AND dob IS NOT NULL AND zipcode != '' AND name != ''"
        )
        .distinct()
    )
    exact_matches = customers.groupBy(*BLOCKING_KEY, "name").count().filter("count > 1")
    matches = union_all(
        [
            find_similar_texts(customers, BLOCKING_KEY, "name", max_edits),
            exact_matches.selectExpr(
                *BLOCKING_KEY, "name AS text_a", "name AS text_b", "0 AS distance"
            ),
        ]
    )
    for side in ("a", "b"):
        side_customers = customers.withColumnsRenamed(
            {"name": f"text_{side}", "customer_id": side}
        )
        matches = tiled_join(side_customers, matches, [*BLOCKING_KEY, f"text_{side}"])
    return (
        matches.filter("a != b")
        .groupBy(
            least("a", "b").alias("customer_a"), greatest("a", "b").alias("customer_b")
        )
        .agg(F.min("distance").alias("distance"))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked transitively by a shared email or phone number. The smallest id is the cluster id."""
    records = (
        InputReader(spark, data_dir)
        .feed(CUSTOMERS)
        .filter(col("customer_id").isNotNull())
    )
    components = connected_components(_build_contact_edges(records)).toDF(
        "customer_id", "cluster_id"
    )
    sizes = components.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    clustered = union_all(
        [
            salted_join(components, sizes, ["cluster_id"], "inner"),
            sizes.withColumn("customer_id", col("cluster_id")),
        ]
    )
    all_customers = (
        records.select("customer_id").distinct().join(clustered, "customer_id", "left")
    )
    return all_customers.withColumn(
        "cluster_id", coalesce("cluster_id", "customer_id")
    ).fillna(1, ["cluster_size"])


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of linked customers into one golden record, using field-level survivorship.

    Each field comes from the cluster's latest record in which it is neither blank nor a placeholder.
    Records that pass all audit rules take precedence, and ties are broken by the greatest value.
    """
    inputs = InputReader(spark, data_dir)
    records = inputs.feed(CUSTOMERS)
    rules = inputs.rules().checked(CUSTOMERS, records)
    contacts = _normalize_contacts()
    validity_checks = {
        "name": trim("name") != "",
        "email": contacts["email"].isNotNull(),
        "phone_number": contacts["phone"].isNotNull(),
        "dob": col("dob") != PLACEHOLDER_DOB,
        "address": col("address").rlike("[^ |]"),
    }
    clusters = customer_identity_clusters(spark, data_dir)
    survivorship_exprs = (
        F.max(when(is_valid, struct("passes", "created_time", name)))[name].alias(name)
        for name, is_valid in validity_checks.items()
    )
    flagged = records.select(
        "customer_id",
        "created_time",
        *validity_checks,
        (~violates_any(rules)).alias("passes"),
    )
    members = salted_join(flagged, clusters, CUSTOMERS.key, "inner")
    return members.groupBy("cluster_id", "cluster_size").agg(
        count("*").alias("source_rows"), *survivorship_exprs
    )


def _normalize_contacts() -> dict[str, Column]:
    """Return email and phone expressions normalized for matching, with null for blank or placeholder values."""
    email = translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase)
    digits = regexp_replace("phone_number", "[^0-9]", "")
    return {
        "email": when(~email.isin("", PLACEHOLDER_EMAIL), email),
        "phone": when(col("phone_number").rlike("[1-9]"), digits),
    }


def _build_contact_edges(records: DataFrame) -> DataFrame:
    """Link each customer to the smallest id with the same email or phone: a star graph per contact, not all pairs."""
    contact_columns = _normalize_contacts()
    unpivoted = records.withColumns(contact_columns).unpivot(
        "customer_id", list(contact_columns), "kind", "contact"
    )
    contacts = materialize(unpivoted.filter(col("contact").isNotNull()).distinct())
    contact_stats = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("least"), count("*").alias("holders")
    )
    linked = salted_join(
        contacts, contact_stats.filter("holders > 1"), ["kind", "contact"], "inner"
    )
    return (
        linked.filter("customer_id != least").select("customer_id", "least").distinct()
    )
