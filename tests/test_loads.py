"""Test that loads can be rerun, resumed and interrupted without losing or duplicating rows."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest

from starload.jobs import JOBS
from starload.model.retail import (
    AUDIT_LOG,
    CORE_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROFILE,
    DIMENSIONS,
    FACT_SALES,
    FEEDS,
    SALES_QUARANTINE,
    STAGE_LAYER,
    STAGING_TABLES,
)
from starload.plans import dimensions, facts
from starload.plans.dimensions import customers
from starload.plans.dimensions.customer_history import REJECTED_VERSIONS
from starload.plans.dimensions.sql import (
    CUSTOMER_SCD2_BY_DELIVERY_SQL,
    CUSTOMER_SCD2_LOAD_SQL,
    PRODUCT_SCD3_LOAD_SQL,
)
from starload.plans.facts.extract import STAR_EXTRACT
from starload.plans.facts.sql import (
    DAILY_SUMMARY_UPSERT_SQL,
    UNNUMBERED_FACTS_SQL,
    VERSIONS_OF_SALES_SQL,
)
from starload.plans.quality.sql import SALES_QUARANTINE_SQL
from starload.plans.warehouse import backlog, loaded_mart_validation, warehouse_load
from starload.plans.warehouse.incremental import DeliveryLoader
from starload.plans.warehouse.layers import reset
from starload.plans.warehouse.top_up import warehouse_top_up
from starload.sources.inputs import InputReader
from starload.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    APRIL,
    FEBRUARY,
    MARCH,
    assert_matches_sql,
    assert_rows,
    at,
    collect_multiset,
    customer,
    make_sale,
    run_checks_concurrently,
    write_inbox,
    write_inputs,
)


def snapshot_warehouse(spark, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    tables = (
        table
        for table in CORE_TABLES
        if warehouse.has(table) and table.layer != STAGE_LAYER
    )
    return {
        table.qualified_name: collect_multiset(warehouse.read(table))
        for table in tables
    }


def compute_file_checksums(directory):
    return {
        file.name: sha256(file.read_bytes()).digest()
        for file in Path(directory).iterdir()
    }


def make_loader(spark, data_dir, warehouse_dir):
    reader = InputReader(spark, data_dir)
    return DeliveryLoader(
        Warehouse(spark, warehouse_dir),
        {feed: reader.feed(feed) for feed in FEEDS},
        reader.rules(),
    )


def assert_numbered_by_delivery(fact_df):
    sorted_rows = sorted(
        collect_multiset(fact_df, "load_date", "sales_line_number").elements()
    )
    assert [line_number for _, line_number in sorted_rows] == list(
        range(1, len(sorted_rows) + 1)
    )


def stop(*_):
    raise InterruptedError


class TestIdempotency:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("twice")
        input_checksums = compute_file_checksums(odd_dir)

        def check_idempotency(name):
            warehouse_dir = str(base_dir / name)
            first_run = collect_multiset(
                JOBS[name](spark, odd_dir, warehouse_dir).drop("is_new")
            ), snapshot_warehouse(spark, warehouse_dir)
            rerun_df = JOBS[name](spark, odd_dir, warehouse_dir)
            assert first_run == (
                collect_multiset(rerun_df.drop("is_new")),
                snapshot_warehouse(spark, warehouse_dir),
            )
            assert (
                "is_new" not in rerun_df.columns or rerun_df.filter("is_new").isEmpty()
            )
            assert compute_file_checksums(odd_dir) == input_checksums

        return run_checks_concurrently(request, check_idempotency)

    @pytest.mark.parametrize(
        "name",
        [
            "warehouse_load",
            "warehouse_load_restart",
            "customer_files_to_dimension",
            "configured_unique_checks",
            "land_sales_feed",
            "audit_product_feed",
            "audit_sales_feed",
            "customer_quarantine_merge",
            "unique_email_check",
            "unique_email_quarantine",
            "unique_sku_enforce",
            "scd2_history_repair",
        ],
    )
    def test_rerun_leaves_outputs_and_inputs_unchanged(self, outcomes, name):
        outcomes[name].result()


def test_overwriting_inputs_does_not_affect_loaded_warehouse(
    spark, tmp_path, warehouse_dir
):
    warehouse_load(
        spark,
        write_inputs(tmp_path / "in", **generate_edge_case_tables()),
        warehouse_dir,
    )
    snapshot = snapshot_warehouse(spark, warehouse_dir)
    write_inputs(tmp_path / "in")
    assert snapshot_warehouse(spark, warehouse_dir) == snapshot


def test_full_load_matches_individual_jobs(spark, odd_dir, warehouse_dir):
    warehouse_load(spark, odd_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    reference_queries = {
        DIM_CUSTOMER: CUSTOMER_SCD2_LOAD_SQL,
        DIM_PRODUCT: PRODUCT_SCD3_LOAD_SQL,
        FACT_SALES: UNNUMBERED_FACTS_SQL,
        SALES_QUARANTINE: SALES_QUARANTINE_SQL,
    }
    for table, sql in reference_queries.items():
        assert_matches_sql(
            warehouse.read(table).drop("sales_line_number"), odd_dir, sql
        )
    assert_numbered_by_delivery(warehouse.read(FACT_SALES))


def test_load_publishes_nothing_when_final_step_fails(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(backlog, "publish_dimensions", stop)
    with pytest.raises(InterruptedError):
        warehouse_load(spark, odd_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    assert warehouse.read(FACT_SALES).isEmpty()
    for dimension in DIMENSIONS:
        assert collect_multiset(warehouse.read(dimension)) == collect_multiset(
            InputReader(spark, odd_dir).table(dimension)
        )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_fact_line_numbers_are_consecutive_in_delivery_order(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fact_df = facts.sales_fact_load(spark, data_dir)
    assert_matches_sql(
        fact_df.drop("sales_line_number"), data_dir, UNNUMBERED_FACTS_SQL
    )
    assert_numbered_by_delivery(fact_df)


def test_incremental_facts_and_summary_match_full_load(
    spark, odd_dir, tmp_path, warehouse_dir
):
    sales, stored_rows = generate_edge_case_tables()["sales_load"], collect_multiset(
        spark.range(0)
    )
    for run_index, load_date in enumerate([FEBRUARY, MARCH, FEBRUARY, APRIL]):
        data_dir = write_inputs(
            tmp_path / str(run_index),
            sales_load=[row for row in sales if row["load_date"] == load_date],
        )
        fact_df = facts.sales_fact_load(spark, data_dir, warehouse_dir)
        summary_df = facts.daily_summary_upsert(spark, data_dir, warehouse_dir)
        assert stored_rows <= (stored_rows := collect_multiset(fact_df))
    assert sorted(row[0] for row in stored_rows.elements()) == list(
        range(1, len(stored_rows) + 1)
    )
    assert_matches_sql(fact_df.drop("sales_line_number"), odd_dir, UNNUMBERED_FACTS_SQL)
    assert_matches_sql(summary_df, odd_dir, DAILY_SUMMARY_UPSERT_SQL)


def test_key_lookup_assigns_one_surrogate_key_per_customer_version(
    spark, odd_dir, hot_keys
):
    sales_df = facts.sales_customer_key_lookup(spark, odd_dir)
    assert_matches_sql(sales_df.drop("customer_key"), odd_dir, VERSIONS_OF_SALES_SQL)
    key_mappings = set(
        collect_multiset(
            sales_df.filter("version_start IS NOT NULL"),
            "customer_key",
            "customer_id",
            "version_start",
        )
    )
    assert (
        len(key_mappings)
        == len({row[0] for row in key_mappings if row[0] > 0})
        == len({row[1:] for row in key_mappings})
    )


def test_late_arriving_version_preserves_existing_surrogate_key(
    spark, tmp_path, warehouse_dir
):
    sales = [
        make_sale("early", sales_timestamp=at(3)),
        make_sale("later"),
        make_sale("walk-in", customer_id=None),
    ]
    for start, early_key in ((5, -2), (2, 2)):
        records = [customer(name=f"since {start}", created_time=at(start))]
        data_dir = write_inputs(
            tmp_path / str(start), sales_load=sales, customer_load=records
        )
        sales_df = facts.sales_customer_key_lookup(spark, data_dir, warehouse_dir)
        assert_rows(
            sales_df.select("order_id", "customer_key"),
            [("early", early_key), ("later", 1), ("walk-in", -1)],
        )


def test_restart_rewrites_only_incomplete_delivery(spark, tmp_path, warehouse_dir):
    def write_feeds(dir_name, march_order_id):
        sales = [
            make_sale("early", quantity=0),
            make_sale(march_order_id, quantity=0, load_date=MARCH),
        ]
        return write_inputs(
            tmp_path / dir_name,
            sales_load=sales,
            customer_load=[customer(load_date=MARCH)],
        )

    interrupted_loader = make_loader(
        spark, write_feeds("first", "mistaken"), warehouse_dir
    )
    assert interrupted_loader.stage_pending() == [FEBRUARY, MARCH]
    interrupted_loader.load(FEBRUARY)
    interrupted_loader.write(MARCH)
    assert (
        interrupted_loader.warehouse.read(FACT_SALES).count() == 2
        and interrupted_loader.warehouse.read(DIM_CUSTOMER).isEmpty()
    )

    restarted_loader = make_loader(
        spark, write_feeds("second", "corrected"), warehouse_dir
    )
    assert restarted_loader.run() == [MARCH]
    fact_df = restarted_loader.warehouse.read(FACT_SALES)
    assert_rows(
        fact_df.select("sales_line_number", "order_id"),
        [(1, "early"), (2, "corrected")],
    )
    assert (
        snapshot_warehouse(spark, warehouse_dir)["load_schema.audit_logs"].total() == 2
    )
    assert restarted_loader.warehouse.read(DIM_CUSTOMER).count() == 1


def test_late_rows_for_completed_load_date_are_loaded_once(
    spark, tmp_path, warehouse_dir
):
    sales = [make_sale("first", quantity=0)]
    records = [customer(credit_score=700, load_date=MARCH)]
    make_loader(
        spark,
        write_inputs(tmp_path / "noon", sales_load=sales, customer_load=records),
        warehouse_dir,
    ).run()
    updated_feeds = {
        "sales_load": [*sales, make_sale("late", quantity=0)],
        "customer_load": [*records, customer(), customer("C2")],
    }
    loader = make_loader(
        spark, write_inputs(tmp_path / "evening", **updated_feeds), warehouse_dir
    )
    assert loader.run() == [FEBRUARY, MARCH] and loader.run() == []
    read_table = loader.warehouse.read
    assert_rows(
        read_table(FACT_SALES).select("sales_line_number", "order_id"),
        [(1, "first"), (2, "late")],
    )
    assert_rows(
        read_table(DIM_PROFILE).select("customer_id", "credit_score"),
        [("C1", 700), ("C2", 500)],
    )
    assert read_table(AUDIT_LOG).count() == 2


def test_scd2_creates_version_for_customer_with_backdated_load_date(
    spark, tmp_path, warehouse_dir
):
    records = [customer("prompt", load_date=MARCH), customer("late")]
    for count in (1, 2):
        data_dir = write_inputs(tmp_path / str(count), customer_load=records[:count])
        merged_df = dimensions.customer_scd2_by_delivery(spark, data_dir, warehouse_dir)
    assert_rows(merged_df.select("customer_id"), [("prompt",), ("late",)])


def test_top_up_inserts_only_new_rows_and_skips_processed_files(
    spark, tmp_path, warehouse_dir
):
    invalid_customer = customer(gender="x")
    zero_quantity_sale = make_sale(quantity=0)
    data_dir = write_inputs(
        tmp_path / "in",
        customer_load=[invalid_customer],
        sales_load=[zero_quantity_sale],
    )
    warehouse_load(spark, data_dir, warehouse_dir)
    renamed_customer = invalid_customer | {"name": "New Name", "created_time": at(5)}
    inbox = write_inbox(
        tmp_path / "inbox",
        customer=[invalid_customer, renamed_customer],
        sales=[zero_quantity_sale, make_sale("O2"), make_sale("O2")],
    )

    warehouse = Warehouse(spark, warehouse_dir)
    rules = InputReader(spark, data_dir).rules()
    changes_df = warehouse_top_up(warehouse, inbox, rules, FEBRUARY).filter(
        "rows_after != rows_before"
    )
    assert_rows(
        changes_df,
        [("audit_logs", 2, 3, 0), ("dim_customer", 1, 2, 1), ("fact_sales", 1, 2, 0)],
    )
    assert_rows(
        warehouse.read(FACT_SALES).select("sales_line_number", "order_id"),
        [(1, "O1"), (2, "O2")],
    )
    snapshot = snapshot_warehouse(spark, warehouse_dir)
    warehouse_top_up(warehouse, inbox, rules, MARCH)
    assert snapshot_warehouse(spark, warehouse_dir) == snapshot


def test_invalid_rows_are_reported_and_retained_without_truncation(
    spark, tmp_path, warehouse_dir
):
    records = [customer(address=f"Street|{'x' * 80}|State|Land|1")]
    sales = [
        make_sale(quantity=1_000_000),
        make_sale(sales_date_key=20230201, customer_id="c1", order_id=None),
    ]
    data_dir = write_inputs(tmp_path / "in", customer_load=records, sales_load=sales)
    assert_rows(
        loaded_mart_validation(
            spark, data_dir, warehouse_dir, last=date(2023, 1, 31)
        ).filter("violations > 0"),
        [
            ("dim_customer", "city", "length", 1, 1, 80),
            ("fact_sales", "sales_value", "precision", 2, 1, None),
            ("fact_sales", "order_id", "required", 2, 1, None),
            ("fact_sales", "sales_date_key", "reference", 2, 1, None),
            ("fact_sales", "customer_id", "reference", 2, 1, None),
        ],
    )
    assert_rows(
        Warehouse(spark, warehouse_dir).read(DIM_CUSTOMER).select("city"), [("x" * 80,)]
    )


def test_sentinel_sales_dates_do_not_extend_calendar_range(spark, tmp_path):
    timestamps = [datetime(9999, 12, 31), datetime(1900, 1, 1), datetime(2022, 12, 31)]
    sales = [
        make_sale(sales_date_key=int(f"{ts:%Y%m%d}"), sales_timestamp=ts)
        for ts in timestamps
    ]
    data_dir = write_inputs(tmp_path, sales_load=sales)
    assert dimensions.calendar_dimension_load(spark, data_dir).count() == 730
    assert (
        dimensions.calendar_dimension_load(
            spark, data_dir, first=date(2023, 12, 1)
        ).count()
        == 31
    )


def test_switching_loaders_preserves_existing_facts(spark, tmp_path, warehouse_dir):
    def load_by_delivery(spark, data_dir, warehouse_dir):
        make_loader(spark, data_dir, warehouse_dir).run()

    for order_ids, load_fn in (
        ("A", facts.sales_fact_load),
        ("B", load_by_delivery),
        ("ABC", warehouse_load),
    ):
        load_fn(
            spark,
            write_inputs(
                tmp_path / order_ids,
                sales_load=[make_sale(order_id) for order_id in order_ids],
            ),
            warehouse_dir,
        )
    fact_df = Warehouse(spark, warehouse_dir).read(FACT_SALES)
    assert_rows(
        fact_df.select("sales_line_number", "order_id"), [(1, "A"), (2, "B"), (3, "C")]
    )


def test_scd2_merge_resumes_after_last_published_delivery(
    spark, odd_dir, warehouse_dir, monkeypatch
):
    original_merge = customers.merged_customers
    attempts = []

    def fail_first_march_merge(snapshot, records, delivery):
        attempts.append(delivery)
        return (
            stop()
            if attempts == [FEBRUARY, MARCH]
            else original_merge(snapshot, records, delivery)
        )

    monkeypatch.setattr(customers, "merged_customers", fail_first_march_merge)
    with pytest.raises(InterruptedError):
        dimensions.customer_scd2_by_delivery(spark, odd_dir, warehouse_dir)
    result_df = dimensions.customer_scd2_by_delivery(spark, odd_dir, warehouse_dir)
    assert attempts == [FEBRUARY, MARCH, MARCH, APRIL]
    assert_matches_sql(result_df, odd_dir, CUSTOMER_SCD2_BY_DELIVERY_SQL)


def test_scd2_repair_produces_valid_history_and_saves_rejected_versions(
    spark, odd_dir, warehouse_dir
):
    dimensions.scd2_history_repair(spark, odd_dir, warehouse_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    original_df = InputReader(spark, odd_dir).table(DIM_CUSTOMER)
    expected_rejected_df = original_df.filter(
        "customer_id IS NULL OR effective_start_date IS NULL"
    )
    assert customers.CUSTOMER_HISTORY.damage(warehouse.read(DIM_CUSTOMER)).isEmpty()
    assert collect_multiset(warehouse.read(REJECTED_VERSIONS)) == collect_multiset(
        expected_rejected_df
    )


def test_reset_creates_typed_tables_with_matching_staging_and_mart_schemas(
    spark, warehouse_dir
):
    reset(Warehouse(spark, warehouse_dir))
    schemas = {
        table.qualified_name: table.schema
        for table in Warehouse(spark, warehouse_dir).tables()
    }
    assert (
        schemas == {table.qualified_name: table.schema for table in CORE_TABLES}
        and len(schemas) == 17
    )
    assert all(
        schemas[staging_table.qualified_name] == schemas[table.qualified_name]
        for table, staging_table in STAGING_TABLES.items()
    )


def test_first_load_after_reset_seeds_from_input_tables(spark, tmp_path, warehouse_dir):
    reset(Warehouse(spark, warehouse_dir))
    data_dir = write_inputs(
        tmp_path / "in",
        dim_customer_profile=[customer("old")],
        customer_load=[customer("new")],
    )
    profiles_df = dimensions.customer_profile_scd1_load(spark, data_dir, warehouse_dir)
    assert_rows(profiles_df.select("customer_id"), [("old",), ("new",)])


def test_rollback_restores_previous_profile_snapshot(spark, odd_dir, warehouse_dir):
    assert not dimensions.profile_snapshot_publish(
        spark, odd_dir, warehouse_dir
    ).isEmpty()
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.roll_back(warehouse.version - 1)
    assert collect_multiset(warehouse.read(DIM_PROFILE)) == collect_multiset(
        InputReader(spark, odd_dir).table(DIM_PROFILE)
    )


def test_inferred_members_track_resolution_status(spark, tmp_path, warehouse_dir):
    sales = [
        make_sale(customer_id=customer_id)
        for customer_id in ("in time", "late", "never")
    ]
    records = [customer("in time"), customer("late", load_date=MARCH)]
    data_dir = write_inputs(tmp_path / "in", sales_load=sales, customer_load=records)
    dimensions.inferred_customer_members(spark, data_dir, warehouse_dir)
    inferred_df = Warehouse(spark, warehouse_dir).read(customers.INFERRED_CUSTOMERS)
    assert_rows(
        inferred_df.select("customer_id", "is_unresolved"),
        [("late", False), ("never", True)],
    )


def test_extract_supports_reading_and_overwriting_single_month_partition(
    spark, tmp_path, warehouse_dir
):
    for price, months in ((Decimal(1), None), (Decimal(2), ["202302"])):
        sales = [
            make_sale(sales_date_key=key, unit_price=price, sales_timestamp=at(1))
            for key in (20230110, 20230210, -1)
        ]
        facts.sales_star_extract(
            spark,
            write_inputs(tmp_path / str(price), sales_load=sales),
            warehouse_dir,
            months,
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert_rows(
        warehouse.read(STAR_EXTRACT).select("month", "sales_value"),
        [(1, 1), (2, 2), (None, 1)],
    )
    assert_rows(
        warehouse.read(STAR_EXTRACT, partitions=["202301"]).select("month"), [(1,)]
    )


def test_restart_restages_only_when_feeds_or_staging_tables_change(
    spark, tmp_path, warehouse_dir
):
    def run_partial_load(data_dir):
        loader = make_loader(spark, data_dir, warehouse_dir)
        loader.write(*loader.stage_pending())
        return loader.warehouse.locations(FACT_SALES)

    data_dir = write_inputs(tmp_path / "early", sales_load=[make_sale()])
    initial_locations = run_partial_load(data_dir)
    assert run_partial_load(data_dir) == initial_locations

    JOBS["dedup_sales_feed"](spark, data_dir, warehouse_dir)
    assert run_partial_load(data_dir) != initial_locations

    run_partial_load(
        write_inputs(tmp_path / "late", sales_load=[make_sale(), make_sale("O2")])
    )
    fact_df = Warehouse(spark, warehouse_dir).read(FACT_SALES)
    assert_rows(fact_df.select("order_id"), [("O1",), ("O2",)])
    assert_numbered_by_delivery(fact_df)
