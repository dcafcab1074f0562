"""Tests for metadata-driven audit rules and audit side effects, such as log and quarantine writes."""

from pathlib import Path

import pytest

from starload.jobs import JOBS
from starload.model.retail import (
    AUDIT_LOG,
    AUDIT_RULES,
    CUSTOMER_QUARANTINE,
    CUSTOMERS,
    DIM_PRODUCT,
    DIM_PROFILE,
    FEEDS,
    PRODUCT_QUARANTINE,
    SALES,
)
from starload.operators.frames import create_empty_df
from starload.operators.rules import MAX_RULES_CONF_KEY, Rule, RuleError, violations
from starload.plans import quality
from starload.plans.quality.catalog import build_default_catalog
from starload.plans.quality.cleaning import REMOVED_CUSTOMERS
from starload.plans.quality.uniqueness import CONFIGURED_CHECKS, run_unique_checks
from starload.sources.inputs import InputReader
from starload.sources.rule_store import RuleStore
from starload.sources.warehouse import Warehouse
from tests.support import (
    FEBRUARY,
    MARCH,
    assert_rows,
    at,
    customer,
    make_dataframe,
    product,
    rule,
    make_sale,
    standard_rules,
    write_inputs,
)


@pytest.mark.parametrize(
    "condition",
    [
        "no_such_column > 1",
        "quantity >",
        "",
        "quantity + 1",
        "order_id",
        "sum(quantity) > 1",
        "rank() OVER (ORDER BY quantity) > 1",
        "quantity > 1) OR (quantity < 0",
    ],
)
def test_rule_condition_must_be_valid_row_level_predicate(spark, condition):
    assert Rule("check_sales_99", None, None, condition).defect(
        create_empty_df(spark, SALES.delivered)
    )


def test_default_rules_are_runnable(spark):
    catalog = build_default_catalog()
    assert len(list(catalog)) == 17
    assert [
        len(catalog.checked(feed, create_empty_df(spark, feed.delivered)))
        for feed in FEEDS
    ] == [8, 3, 1]
    assert catalog["check_cust_06"].condition == "credit_score NOT BETWEEN 0 AND 800"


def test_rules_run_in_single_scan_with_predicate_pushdown(spark, small_dir, capsys):
    inputs = InputReader(spark, small_dir)
    violations(inputs.feed(CUSTOMERS), inputs.rules().for_feed(CUSTOMERS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "PushedFilters: [Or(" in plan


def test_audit_log_reflects_stored_rules(spark, tmp_path):
    rules = [
        rule("CHECK_Cust_young", "year(dob) > 2000 -- minors"),
        rule("check_cust_unfinished", None),
        rule("checkXcust_01", "true"),
        rule("check_depot_01", "depot IS NULL"),
    ]
    records = [
        customer("C1"),
        customer("C2", dob=at(1).date()),
        customer("C3", dob=None, gender="x"),
    ]
    data_dir = write_inputs(tmp_path, customer_load=records, audit_rules=rules)
    expected = [
        (
            "C2",
            "load_schema.customer_load",
            "CHECK_Cust_young",
            "about CHECK_Cust_young",
        )
    ]
    assert_rows(quality.audit_customer_feed(spark, data_dir), expected)
    assert quality.audit_sales_feed(
        spark, write_inputs(tmp_path, sales_load=[make_sale()], audit_rules=rules)
    ).isEmpty()
    assert quality.quality_scorecard(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        "audit_customer_feed",
        "customer_quarantine_merge",
        "customer_files_to_dimension",
        "warehouse_load",
        "warehouse_load_restart",
        "stream_customer_audit",
    ],
)
def test_invalid_rule_fails_job_before_any_write(spark, tmp_path, warehouse_dir, job):
    data_dir = write_inputs(
        tmp_path / "in",
        audit_rules=[*standard_rules(), rule("check_cust_99", "shoe_size > 50")],
    )
    with pytest.raises(RuleError, match="check_cust_99"):
        JOBS[job](spark, data_dir, warehouse_dir)
    assert not Path(warehouse_dir).exists()


def test_missing_uniqueness_rule_raises(spark, tmp_path):
    with pytest.raises(RuleError, match="unique_cust_01"):
        quality.unique_email_check(spark, write_inputs(tmp_path, audit_rules=[]))


def test_audit_quarantines_earliest_failing_row_unless_already_quarantined(
    spark, tmp_path, warehouse_dir
):
    records = [
        customer("C1", name="clean"),
        customer(
            "C1", name="earlier", gender="x", credit_score=801, created_time=at(2)
        ),
        customer("C1", name="later", gender="x", created_time=at(3)),
        customer("C2", name="sent", gender="x"),
        *[customer(None, name="nobody")] * 2,
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        customer_load=records,
        customer_audit=[customer("C2", name="stored")],
    )
    assert quality.audit_customer_feed(spark, data_dir, warehouse_dir).count() == 6
    quarantine = Warehouse(spark, warehouse_dir).read(CUSTOMER_QUARANTINE)
    assert_rows(
        quarantine.select("customer_id", "name"),
        [("C1", "earlier"), ("C2", "stored"), (None, "nobody")],
    )


def test_auditing_later_load_appends_to_log(spark, tmp_path, warehouse_dir):
    for load_date in (FEBRUARY, MARCH, MARCH):
        data_dir = write_inputs(
            tmp_path / "in", sales_load=[make_sale(quantity=0, load_date=load_date)]
        )
        quality.audit_sales_feed(spark, data_dir, warehouse_dir)
    assert_rows(
        Warehouse(spark, warehouse_dir).read(AUDIT_LOG).select("load_date"),
        [(FEBRUARY,), (MARCH,)],
    )


def test_log_retains_all_inputs_for_same_load_date_including_duplicates(
    spark, tmp_path, warehouse_dir
):
    for order_ids, expected_count in (("AA", 2), ("B", 3), ("AA", 3), ("AAAB", 4)):
        data_dir = write_inputs(
            tmp_path / order_ids,
            sales_load=[make_sale(order_id, quantity=0) for order_id in order_ids],
        )
        assert quality.audit_sales_feed(spark, data_dir, warehouse_dir).count() == len(
            order_ids
        )
        audit_log = Warehouse(spark, warehouse_dir).read(AUDIT_LOG)
        assert_rows(
            audit_log.select("audit_rule_id", "description"),
            [("CHECK_SALES_02", "about CHECK_SALES_02")] * expected_count,
        )


def test_later_uniqueness_check_logs_only_new_violations(
    spark, tmp_path, warehouse_dir
):
    for customer_ids in ("AB", "BC"):
        records = [
            customer(customer_id, email="shared@mail.example")
            for customer_id in customer_ids
        ]
        quality.unique_email_check(
            spark,
            write_inputs(tmp_path / customer_ids, customer_load=records),
            warehouse_dir,
        )
    assert_rows(
        Warehouse(spark, warehouse_dir).read(AUDIT_LOG).select("record_id"),
        [("A",), ("B",), ("C",)],
    )


def test_enforces_email_and_order_uniqueness_and_retained_rows_pass_recheck(
    spark, tmp_path, warehouse_dir
):
    records = [
        customer("C3"),
        *(
            customer(customer_id, email="shared@mail.example")
            for customer_id in ("C1", "C1", None)
        ),
    ]
    sales = [
        make_sale(),
        make_sale(),
        make_sale(customer_id=None),
        make_sale("O2"),
        make_sale("O2", quantity=2),
        make_sale(None, customer_id="C2"),
    ]
    products = [product(product_id, sku="S") for product_id in ("P1", "P2")]
    data_dir = write_inputs(
        tmp_path / "in", customer_load=records, sales_load=sales, product_load=products
    )
    assert_rows(
        quality.configured_unique_checks(spark, data_dir, warehouse_dir).drop(
            "audit_rule_id"
        ),
        [
            ("customer_load", 1, 2, 2, 3, 1),
            ("product_load", 1, 2, 2, 0, 2),
            ("sales_load", 1, 2, 2, 3, 3),
        ],
    )
    warehouse = Warehouse(spark, warehouse_dir)
    logged_ids = warehouse.read(AUDIT_LOG).select("record_id")
    assert_rows(
        logged_ids, [("C1",), ("",), ("P1",), ("P2",), ("C1, 20230110",), ("20230110",)]
    )

    retained_by_feed = {SALES: warehouse.read(SALES.working_copy)}
    catalog = RuleStore(spark, warehouse_dir).catalog()
    recheck_summary = run_unique_checks(
        warehouse, retained_by_feed, catalog, CONFIGURED_CHECKS[2:]
    )
    assert_rows(recheck_summary, [("sales_load", "unique_sales_01", 0, 2, 2, 0, 3)])


def test_max_rule_count_is_configurable(spark, configure, small_dir):
    configure(MAX_RULES_CONF_KEY, 3)
    with pytest.raises(RuleError, match=MAX_RULES_CONF_KEY):
        InputReader(spark, small_dir).rules()


def test_enforcing_unique_skus_logs_and_quarantines_each_conflicting_product(
    spark, tmp_path, warehouse_dir
):
    conflicting_products = [
        product(product_id, sku="S", created_time=at(day))
        for product_id in ("P1", None)
        for day in (1, 2)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        product_load=[
            *conflicting_products,
            *[product("P2")] * 2,
            product("P3", sku=None),
        ],
    )
    valid_products = quality.unique_sku_enforce(spark, data_dir, warehouse_dir)
    assert_rows(valid_products.select("product_id"), [("P2",), ("P2",), ("P3",)])
    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows(warehouse.read(AUDIT_LOG).select("record_id"), [("P1, S",), ("S",)])
    assert_rows(
        warehouse.read(PRODUCT_QUARANTINE).select("product_id", "created_time"),
        [("P1", at(1)), (None, at(1))],
    )


def test_clean_and_removed_rows_reconcile_with_input(spark, odd_dir, warehouse_dir):
    clean = quality.clean_customer_feed(spark, odd_dir, warehouse_dir)
    removed = Warehouse(spark, warehouse_dir).read(REMOVED_CUSTOMERS)
    restored = (
        removed.selectExpr("*", "explode(sequence(1, copies))")
        .select(*clean.columns)
        .union(clean)
    )
    source = InputReader(spark, odd_dir).feed(CUSTOMERS)
    assert restored.count() == source.count() and restored.exceptAll(source).isEmpty()
    assert_rows(
        removed.select("removed_by").distinct(),
        [("repeat",), ("rule",), ("shared_email",)],
    )


def test_reports_removed_duplicate_count(spark, tmp_path, warehouse_dir):
    data_dir = write_inputs(
        tmp_path / "in",
        product_load=[product("P1"), product("P2"), product("P3", name="Oil")],
    )
    assert (
        quality.dedup_product_revisions(
            spark, data_dir, warehouse_dir, compared=["name"]
        ).count()
        == 2
    )
    assert (
        Warehouse(spark, warehouse_dir).progress("duplicates_removed/product_load") == 1
    )


def test_released_customers_are_removed_from_quarantine(spark, tmp_path, warehouse_dir):
    records = [
        customer("fixed", created_time=at(2)),
        customer("failing", gender="x", created_time=at(2)),
    ]
    quarantined = [
        customer(customer_id, gender="x")
        for customer_id in ("fixed", "failing", "silent")
    ]
    data_dir = write_inputs(
        tmp_path / "in", customer_load=records, customer_audit=quarantined
    )
    quality.quarantine_release(spark, data_dir, warehouse_dir)
    remaining = Warehouse(spark, warehouse_dir).read(CUSTOMER_QUARANTINE)
    assert_rows(remaining.select("customer_id"), [("failing",), ("silent",)])


def test_publishes_only_tables_without_violations(spark, tmp_path, warehouse_dir):
    duplicates = [product(update_time=at(1))] * 2
    data_dir = write_inputs(
        tmp_path / "in", dim_customer_profile=[customer()], dim_product=duplicates
    )
    quality.mart_constraint_check(spark, data_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(DIM_PROFILE).count() == 1
    assert not warehouse.has(DIM_PRODUCT)


def test_rule_store_reflects_schema_changes_and_looks_up_rules_by_table(
    spark, warehouse_dir
):
    store = RuleStore(spark, warehouse_dir)
    rules = make_dataframe(spark, AUDIT_RULES, standard_rules())
    store.write(rules.drop("sql_constraint"))
    assert "sql_constraint" not in store.read().columns
    store.write(rules)
    assert store.read().columns == AUDIT_RULES.columns
    assert store.rules_for("sales_load") == store.rules_for("load_schema.sales_load")
    ids = [sales_rule.id for sales_rule in store.rules_for("sales_load")]
    assert ids == ["CHECK_SALES_02", "check_sales_01", "check_sales_03"]
    with pytest.raises(LookupError, match="depot_load"):
        store.rules_for("depot_load")


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_rule_store_rejects_null_and_duplicate_ids(spark, warehouse_dir, ids):
    with pytest.raises(RuleError):
        RuleStore(spark, warehouse_dir).write(
            make_dataframe(spark, AUDIT_RULES, [rule(rule_id, None) for rule_id in ids])
        )
    assert not Path(warehouse_dir).exists()


def test_catalog_refresh_flags_invalid_rules(spark, tmp_path):
    conditions = {
        "check_prod_ok": "price < 0",
        "check_prod_alien": "quantity < 0",
        "check_prod_number": "price",
    }
    data_dir = write_inputs(
        tmp_path, audit_rules=[rule(*pair) for pair in conditions.items()]
    )
    runnable = quality.rule_catalog_refresh(spark, data_dir).filter("runnable")
    assert_rows(runnable.select("audit_rule_id"), [("check_prod_ok",)])
