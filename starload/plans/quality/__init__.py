"""Data quality plans for the feeds: deduplication, rule audits, uniqueness checks, quarantine and reporting."""

from starload.plans.quality.audits import (
    audit_customer_feed,
    audit_product_feed,
    audit_sales_feed,
)
from starload.plans.quality.catalog import rule_catalog_refresh
from starload.plans.quality.cleaning import clean_customer_feed
from starload.plans.quality.constraints import (
    invalid_value_counts,
    mart_constraint_check,
    required_field_gaps,
    sales_foreign_key_check,
)
from starload.plans.quality.duplicates import (
    dedup_customer_feed,
    dedup_product_revisions,
    dedup_sales_feed,
    duplicate_counts,
)
from starload.plans.quality.quarantine import (
    customer_quarantine_merge,
    product_quarantine,
    quarantine_release,
    sales_quarantine,
)
from starload.plans.quality.scorecards import (
    audit_review_sample,
    quality_scorecard,
    revenue_at_risk,
    sales_load_reconciliation,
)
from starload.plans.quality.uniqueness import (
    chosen_unique_check,
    configured_unique_checks,
    unique_email_check,
    unique_email_quarantine,
    unique_order_conflicts,
    unique_sku_enforce,
)

__all__ = [
    "audit_customer_feed",
    "audit_product_feed",
    "audit_review_sample",
    "audit_sales_feed",
    "chosen_unique_check",
    "clean_customer_feed",
    "configured_unique_checks",
    "customer_quarantine_merge",
    "dedup_customer_feed",
    "dedup_product_revisions",
    "dedup_sales_feed",
    "duplicate_counts",
    "invalid_value_counts",
    "mart_constraint_check",
    "product_quarantine",
    "quality_scorecard",
    "quarantine_release",
    "required_field_gaps",
    "revenue_at_risk",
    "rule_catalog_refresh",
    "sales_foreign_key_check",
    "sales_load_reconciliation",
    "sales_quarantine",
    "unique_email_check",
    "unique_email_quarantine",
    "unique_order_conflicts",
    "unique_sku_enforce",
]
