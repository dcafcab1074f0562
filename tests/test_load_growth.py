"""Check that a load's per-task sort size and shuffled history stay bounded as the warehouse grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starload.model.retail import CUSTOMERS, DIM_CUSTOMER, SALES
from starload.operators.skew import (
    BROADCAST_BYTES_CONF_KEY,
    TASK_ROWS_CONF_KEY,
    HotKeys,
)
from starload.plans.dimensions.customers import CUSTOMER_HISTORY
from starload.plans.facts.sales import build_fact_rows
from starload.plans.feeds import with_address_columns
from starload.sources.scratch import materialize
from tests.support import (
    MARCH,
    assert_rows,
    at,
    collect_multiset,
    customer,
    make_dataframe,
    make_sale,
)


def test_fact_numbering_has_bounded_partition_size(spark, configure, monkeypatch):
    configure(TASK_ROWS_CONF_KEY, 100)
    monkeypatch.setattr("starload.operators.numbering.MIN_ROWS_PER_TASK", 5)
    sales_df = materialize(
        make_dataframe(
            spark, SALES.delivered, [make_sale(f"O{i}") for i in range(2_000)]
        ).repartition(20)
    )
    facts_df = build_fact_rows(sales_df, after=10)
    assert collect_multiset(facts_df, *sales_df.columns) == collect_multiset(sales_df)
    assert_rows(
        facts_df.select("sales_line_number"),
        [(line_number,) for line_number in range(11, 2_011)],
    )
    assert max(collect_multiset(facts_df.select(spark_partition_id())).values()) <= 250


@pytest.mark.parametrize("filter_bytes, rows_joined", [(1 << 20, 200), (1, 300)])
def test_merge_joins_only_potentially_affected_history(
    spark, configure, monkeypatch, filter_bytes, rows_joined
):
    configure(TASK_ROWS_CONF_KEY, 100)
    configure(BROADCAST_BYTES_CONF_KEY, filter_bytes)
    joined_row_counts = []
    original_join = HotKeys.join

    def join_spy(hot_keys, df, lookup_df):
        joined_row_counts.append(df.count())
        return original_join(hot_keys, df, lookup_df)

    monkeypatch.setattr(HotKeys, "join", join_spy)
    customer_ids = [f"C{i}" for i in range(300)]
    existing_df = make_dataframe(
        spark,
        DIM_CUSTOMER,
        [
            customer(customer_id, effective_start_date=at(1), is_active=1)
            for customer_id in customer_ids
        ],
    )
    incoming_df = make_dataframe(
        spark,
        CUSTOMERS.delivered,
        [
            customer(customer_id, created_time=at(2))
            for customer_id in customer_ids[:200]
        ],
    )
    merged_df = CUSTOMER_HISTORY.merge(
        existing_df, with_address_columns(incoming_df), MARCH
    )
    assert collect_multiset(merged_df, "outcome") == {
        ("expired",): 200,
        ("new_version",): 200,
        ("untouched",): 100,
    }
    assert joined_row_counts == [rows_joined]
