"""Feed profiling: exact profiles, and sketch-based estimates where an exact result would shuffle every value."""

from starload.plans.profiling.drift import feed_value_drift
from starload.plans.profiling.exact import feed_column_profile, late_arrival_report
from starload.plans.profiling.sketches import (
    approx_distinct_buyers,
    approx_feed_cardinality,
    approx_hot_keys,
    approx_line_value_quantiles,
)

__all__ = [
    "approx_distinct_buyers",
    "approx_feed_cardinality",
    "approx_hot_keys",
    "approx_line_value_quantiles",
    "feed_column_profile",
    "feed_value_drift",
    "late_arrival_report",
]
