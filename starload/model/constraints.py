"""Data quality constraints for the feeds and the mart: keys, required columns and allowed values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from starload.model.retail import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PROFILE,
    FACT_SALES,
    PRODUCTS,
    SALES,
)
from starload.model.schema import Feed


def sql_literal(value: int | str) -> str:
    """Format `value` as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


@dataclass(frozen=True)
class OneOf:
    """A fixed set of allowed values."""

    values: tuple[int | str, ...]

    def broken_by(self, column: str) -> str:
        """Return a SQL predicate that is true for values outside the set and null for null input."""
        return f"{column} NOT IN ({', '.join(map(sql_literal, self.values))})"


@dataclass(frozen=True)
class Between:
    """An inclusive range of allowed values."""

    low: int
    high: int

    def broken_by(self, column: str) -> str:
        """Return a SQL predicate that is true for values outside the range and null for null input."""
        return f"{column} NOT BETWEEN {self.low} AND {self.high}"


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on one table. Parquet does not enforce them, so jobs validate them."""

    required: tuple[str, ...]
    domains: Mapping[str, OneOf | Between]
    key: tuple[str, ...] = ()


@dataclass(frozen=True)
class UniqueConstraint:
    """A value of `column` may belong to only one `key` in `feed`. If `enforce` is set, conflicting rows are removed."""

    rule_id: str
    feed: Feed
    column: str
    key: tuple[str, ...]
    enforce: bool = False


# Allowed values defined by the source systems.
FLAG = OneOf((0, 1))
CUSTOMER_TYPES = OneOf(("S", "P", "M"))
GENDERS = OneOf(("M", "F", "O"))
LEVELS = Between(1, 5)
BANDS = OneOf(("A", "B", "C", "D", "E"))
CREDIT_SCORES = Between(0, 800)
OCCUPATIONS = OneOf(("Retired", "Job", "Business", "Social", "Student"))
WEIGHT_UNITS = OneOf(("gm", "kg", "mg"))

UNIQUE_EMAIL = UniqueConstraint("unique_cust_01", CUSTOMERS, "email", CUSTOMERS.key)
UNIQUE_SKU = UniqueConstraint("unique_prod_01", PRODUCTS, "sku", PRODUCTS.key)
UNIQUE_ORDER = UniqueConstraint(
    "unique_sales_01", SALES, "order_id", ("customer_id", "sales_date_key")
)

FEED_CONSTRAINTS = {
    CUSTOMERS: TableConstraints(
        required=(
            "customer_id",
            "account_status",
            "customer_type",
            "email",
            "dob",
            "phone_number",
            "address",
            "created_time",
        ),
        domains={
            "account_status": FLAG,
            "customer_type": CUSTOMER_TYPES,
            "gender": GENDERS,
            "customer_class": LEVELS,
            "customer_band": BANDS,
            "credit_score": CREDIT_SCORES,
            "income_level": LEVELS,
        },
    ),
    PRODUCTS: TableConstraints(
        required=("product_id", "sku", "name", "price", "created_time"),
        domains={"package_weight_unit": WEIGHT_UNITS, "status": FLAG},
    ),
    SALES: TableConstraints(required=("sales_date_key", "customer_id"), domains={}),
}

MART_CONSTRAINTS = {
    DIM_CUSTOMER: TableConstraints(
        key=("customer_id", "effective_start_date"),
        required=tuple(
            name
            for name in DIM_CUSTOMER.columns
            if name not in ("name", "gender", "effective_end_date", "hash_key")
        ),
        domains={
            "account_status": FLAG,
            "customer_type": CUSTOMER_TYPES,
            "gender": GENDERS,
            "is_active": FLAG,
        },
    ),
    DIM_PROFILE: TableConstraints(
        key=("customer_id",),
        required=("customer_id", "account_status"),
        domains={
            "account_status": FLAG,
            "customer_class": LEVELS,
            "customer_band": BANDS,
            "credit_score": CREDIT_SCORES,
            "income_level": LEVELS,
            "customer_occupation_category": OCCUPATIONS,
        },
    ),
    DIM_PRODUCT: TableConstraints(
        key=PRODUCTS.key,
        required=(*PRODUCTS.key, "name", "price", "created_time", "update_time"),
        domains={"package_weight_unit": WEIGHT_UNITS, "status": FLAG},
    ),
    DIM_DATE: TableConstraints(
        key=("date_key",), required=tuple(DIM_DATE.columns), domains={}
    ),
    FACT_SALES: TableConstraints(
        key=("sales_line_number",),
        required=tuple(name for name in FACT_SALES.columns if name != "load_date"),
        domains={},
    ),
}

# Maps each foreign key of the fact table to every (table, column) pair that must contain its value.
FACT_REFERENCES = {
    "sales_date_key": ((DIM_DATE, "date_key"),),
    "customer_id": ((DIM_CUSTOMER, "customer_id"), (DIM_PROFILE, "customer_id")),
}

# Measures have enough precision for any sales line, but are expected to stay within the range of the price type.
MEASURES = ("sales_value", "sales_cost", "margin")
MEASURE_LIMIT = 10_000_000
