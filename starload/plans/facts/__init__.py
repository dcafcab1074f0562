"""The sales fact table and the tables derived from it."""

from starload.plans.facts.customer_keys import sales_customer_key_lookup
from starload.plans.facts.extract import sales_star_extract
from starload.plans.facts.sales import sales_fact_load
from starload.plans.facts.summary import daily_summary_upsert

__all__ = [
    "daily_summary_upsert",
    "sales_customer_key_lookup",
    "sales_fact_load",
    "sales_star_extract",
]
