"""Entity resolution: finding customers who are probably the same person."""

from starload.plans.matching.customers import (
    customer_golden_records,
    customer_identity_clusters,
    similar_customer_pairs,
)

__all__ = [
    "customer_golden_records",
    "customer_identity_clusters",
    "similar_customer_pairs",
]
