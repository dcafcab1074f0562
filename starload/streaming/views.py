"""Current-state views over the streaming tables that are stored as logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starload.sources.warehouse import Snapshot
from starload.streaming.customers import (
    EMAIL_CONFLICT_ALERTS,
    LIVE_CUSTOMERS,
    LIVE_PROFILES,
)
from starload.streaming.products import LIVE_PRICES
from starload.streaming.waiting_sales import held_sales

LIVE_VIEWS: dict[str, Callable[[Snapshot], DataFrame]] = {
    "live_customers": LIVE_CUSTOMERS.read,
    "live_profiles": LIVE_PROFILES.read,
    "live_prices": LIVE_PRICES.read,
    "live_email_alerts": EMAIL_CONFLICT_ALERTS.read,
    "live_held_sales": held_sales,
}
