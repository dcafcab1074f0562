"""Parsing for the customer feed's pipe-delimited addresses: street|city|state|country|zipcode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index

ADDRESS_FIELD_POSITIONS = {"city": 2, "state": 3, "country": 4, "zipcode": 5}


def parse_address(address: str = "address") -> dict[str, Column]:
    """Extract city, state, country and zipcode without trimming. Missing fields are ''; a null address yields nulls."""
    padded = concat(address, lit("|" * len(ADDRESS_FIELD_POSITIONS)))
    return {
        name: substring_index(substring_index(padded, "|", pos), "|", -1)
        for name, pos in ADDRESS_FIELD_POSITIONS.items()
    }
