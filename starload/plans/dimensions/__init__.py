"""Load, inspect and repair the customer, profile, product and calendar dimensions."""

from starload.plans.dimensions.customer_history import (
    current_customers,
    customer_change_hash,
    customer_field_changes,
    customer_month_end_counts,
    scd2_history_repair,
    scd2_integrity_check,
)
from starload.plans.dimensions.customers import (
    customer_scd2_by_delivery,
    customer_scd2_load,
    inferred_customer_members,
    scd2_change_plan,
    scd2_merge_outcomes,
)
from starload.plans.dimensions.dates import calendar_dimension_load
from starload.plans.dimensions.products import product_price_history, product_scd3_load
from starload.plans.dimensions.profiles import (
    customer_profile_scd1_load,
    profile_snapshot_publish,
)

__all__ = [
    "calendar_dimension_load",
    "current_customers",
    "customer_change_hash",
    "customer_field_changes",
    "customer_month_end_counts",
    "customer_profile_scd1_load",
    "customer_scd2_by_delivery",
    "customer_scd2_load",
    "inferred_customer_members",
    "product_price_history",
    "product_scd3_load",
    "profile_snapshot_publish",
    "scd2_change_plan",
    "scd2_history_repair",
    "scd2_integrity_check",
    "scd2_merge_outcomes",
]
