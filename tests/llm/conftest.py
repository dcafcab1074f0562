"""Fixtures for the corpus operators."""

import pytest

from starload.operators.skew import BROADCAST_BYTES_CONF_KEY, HOT_KEY_ROWS_CONF_KEY


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, configure):
    """Run a test twice: with default settings, and forcing the salted joins used for large lookups and hot keys."""
    if request.param == "salted":
        configure(BROADCAST_BYTES_CONF_KEY, -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(HOT_KEY_ROWS_CONF_KEY, 20)
