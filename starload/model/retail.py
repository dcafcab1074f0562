"""The retail sales warehouse: three feeds, their audit tables and the star schema they populate."""

from __future__ import annotations

from datetime import date, datetime

from starload.model.schema import (
    LANDING_LAYER,
    LOAD_DATE,
    Feed,
    Table,
    bigint,
    boolean,
    day,
    integer,
    money,
    text,
    timestamp,
)

RULE_LAYER = "foreign_schema"
STAGE_LAYER = "sales_mart_stage"
MART_LAYER = "sales_mart"
SHARED_LAYER = "common_dims"
# Tables maintained by streaming jobs, kept separate from the batch tables.
LIVE_LAYER = "sales_live"

# The default business year for the calendar, and the load timestamp of a full-year run.
YEAR_START = date(2023, 1, 1)
YEAR_END = date(2023, 12, 31)
YEAR_CLOSE_TIME = datetime(2024, 1, 1)

# The three feeds, each with its columns in CSV order and their declared types and lengths.
CUSTOMERS = Feed(
    subject="customer",
    fields=(
        text("customer_id", 100),
        integer("account_status"),
        text("customer_type", 1),
        text("name", 100),
        text("gender", 1),
        text("email"),
        day("dob"),
        text("phone_number", 20),
        text("address"),
        integer("customer_class"),
        text("customer_band", 1),
        integer("credit_score"),
        integer("income_level"),
        text("customer_occupation_category", 20),
        timestamp("created_time"),
    ),
    key=("customer_id",),
    rule_prefix="check_cust_",
    fingerprint="hash_key_dim_customer",
)

PRODUCTS = Feed(
    subject="product",
    fields=(
        text("product_id", 20),
        text("sku", 50),
        text("name", 20),
        text("product_description"),
        text("package_type", 20),
        text("product_category", 20),
        text("product_size", 20),
        text("product_unit_size_desc", 30),
        integer("package_weight"),
        text("package_weight_unit", 5),
        integer("package_color_code"),
        text("brand_name", 50),
        money("price"),
        money("last_price"),
        integer("status"),
        timestamp("created_time"),
    ),
    key=("product_id", "sku"),
    rule_prefix="check_prod_",
)

SALES = Feed(
    subject="sales",
    fields=(
        integer("sales_date_key"),
        text("customer_id", 100),
        text("product_id", 20),
        text("product_sku", 50),
        text("order_id", 30),
        money("unit_price"),
        money("unit_cost"),
        integer("quantity"),
        timestamp("sales_timestamp"),
        timestamp("created_time"),
    ),
    key=(),
    rule_prefix="check_sales_",
    fingerprint="hash_key",
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES)

# Foreign key from a sales line to its product.
SALES_PRODUCT_KEY = ("product_id", "product_sku")

# SCD Type 2 columns: a change to any of these creates a new version of the customer.
CUSTOMER_TRACKED_COLUMNS = (
    "account_status",
    "customer_type",
    "name",
    "gender",
    "email",
    "dob",
    "phone_number",
    "city",
    "state",
    "country",
    "zipcode",
)

# SCD Type 1 columns: overwritten in place, with no history.
PROFILE_ATTRIBUTES = (
    "account_status",
    "customer_class",
    "customer_band",
    "credit_score",
    "income_level",
    "customer_occupation_category",
)

AUDIT_RULES = Table(
    RULE_LAYER,
    "audit_rules",
    (
        text("audit_rule_id", 50),
        text("audit_rule_name", 50),
        text("description"),
        text("sql_constraint"),
    ),
)

AUDIT_LOG = Table(
    LANDING_LAYER,
    "audit_logs",
    (
        text("record_id", 100),
        text("table_name", 50),
        text("audit_rule_id", 50),
        text("description"),
        LOAD_DATE,
        text("row_hash"),
    ),
)

CUSTOMER_QUARANTINE = Table(LANDING_LAYER, "customer_audit", CUSTOMERS.fields)
PRODUCT_QUARANTINE = Table(LANDING_LAYER, "product_audit", PRODUCTS.delivered.fields)
SALES_QUARANTINE = Table(
    LANDING_LAYER, "sales_audit", (*SALES.delivered.fields, text("broken_rules"))
)
QUARANTINE_TABLES = {
    CUSTOMERS: CUSTOMER_QUARANTINE,
    PRODUCTS: PRODUCT_QUARANTINE,
    SALES: SALES_QUARANTINE,
}

DIM_CUSTOMER = Table(
    MART_LAYER,
    "dim_customer",
    (
        *CUSTOMERS.delivered.pick(
            "customer_id",
            "account_status",
            "customer_type",
            "name",
            "gender",
            "email",
            "dob",
            "phone_number",
        ),
        text("city", 50),
        text("state", 50),
        text("country", 50),
        text("zipcode", 20),
        timestamp("created_time"),
        timestamp("update_time"),
        timestamp("effective_start_date"),
        timestamp("effective_end_date"),
        integer("is_active"),
        text("hash_key"),
    ),
)

DIM_PROFILE = Table(
    MART_LAYER,
    "dim_customer_profile",
    CUSTOMERS.delivered.pick("customer_id", *PROFILE_ATTRIBUTES),
)

DIM_PRODUCT = Table(
    MART_LAYER,
    "dim_product",
    (*PRODUCTS.fields, timestamp("update_time"), text("hash_key")),
)

FACT_SALES = Table(
    MART_LAYER,
    "fact_sales",
    (
        bigint("sales_line_number"),
        *SALES.delivered.pick(
            "sales_date_key",
            "customer_id",
            *SALES_PRODUCT_KEY,
            "order_id",
            "unit_price",
            "unit_cost",
            "quantity",
        ),
        money("sales_value", 20),
        money("sales_cost", 20),
        money("margin", 20),
        timestamp("sales_timestamp"),
        timestamp("created_time"),
        timestamp("update_time"),
        LOAD_DATE,
    ),
)

DIM_DATE = Table(
    SHARED_LAYER,
    "dim_date",
    (
        integer("date_key"),
        day("date"),
        text("day_name", 9),
        text("day_name_short", 3),
        integer("month"),
        text("month_name", 9),
        text("month_name_short", 3),
        integer("quarter"),
        integer("year"),
        integer("day_of_week"),
        integer("day_of_month"),
        integer("day_of_quarter"),
        integer("day_of_year"),
        integer("week_of_month"),
        integer("week_of_year"),
        day("first_day_of_week"),
        day("last_day_of_week"),
        day("first_day_of_month"),
        day("last_day_of_month"),
        day("first_day_of_quarter"),
        day("last_day_of_quarter"),
        day("first_day_of_year"),
        day("last_day_of_year"),
        boolean("is_weekend"),
    ),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PROFILE, DIM_PRODUCT)

# Staging tables in which the next version of each mart table is built.
STAGING_TABLES = {
    DIM_CUSTOMER: Table(STAGE_LAYER, "dim_customer_stage", DIM_CUSTOMER.fields),
    DIM_PROFILE: Table(STAGE_LAYER, "dim_customer_profile_stage", DIM_PROFILE.fields),
    DIM_PRODUCT: Table(STAGE_LAYER, "dim_product_stage", DIM_PRODUCT.fields),
    FACT_SALES: Table(STAGE_LAYER, "fact_sales", FACT_SALES.fields),
}

CORE_TABLES = (
    *(feed.landing for feed in FEEDS),
    *QUARANTINE_TABLES.values(),
    AUDIT_LOG,
    AUDIT_RULES,
    *STAGING_TABLES.values(),
    *DIMENSIONS,
    FACT_SALES,
    DIM_DATE,
)

# Layers whose data is preserved when the warehouse is reset.
DURABLE_LAYERS = (MART_LAYER, RULE_LAYER)


def get_feed_by_table(table_name: str) -> Feed:
    """Return the feed whose landing table is `table_name`, which may be qualified or unqualified."""
    for feed in FEEDS:
        if table_name.lower() in (feed.name, feed.landing.qualified_name):
            return feed
    raise LookupError(
        f"{table_name!r} is not a feed; known feeds are {', '.join(feed.name for feed in FEEDS)}"
    )
