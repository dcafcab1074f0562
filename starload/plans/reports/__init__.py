"""Sales reports. Duplicate sales lines count once. Sums ignore nulls and default to 0 when there are no values."""

from starload.plans.reports.baskets import basket_pairs, frequent_product_sets
from starload.plans.reports.buyers import (
    cohort_retention,
    customer_value_scores,
    profile_segment_cube,
)
from starload.plans.reports.categories import (
    category_margin_rollup,
    daily_sales_to_date,
    top_products_by_category,
)
from starload.plans.reports.point_in_time import (
    late_change_restatements,
    regional_sales_restatement,
    sales_point_in_time_customer,
)
from starload.plans.reports.prices import price_change_effect, sales_price_check

__all__ = [
    "basket_pairs",
    "category_margin_rollup",
    "cohort_retention",
    "customer_value_scores",
    "daily_sales_to_date",
    "frequent_product_sets",
    "late_change_restatements",
    "price_change_effect",
    "profile_segment_cube",
    "regional_sales_restatement",
    "sales_point_in_time_customer",
    "sales_price_check",
    "top_products_by_category",
]
