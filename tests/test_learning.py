"""Check that the models beat naive baselines on held-out data and handle edge cases and degenerate inputs."""

import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from starload.model.retail import AUDIT_RULES, PRODUCTS, get_feed_by_table
from starload.operators.frames import conform_to_schema
from starload.operators.rules import RuleCatalog
from starload.plans import learning
from starload.plans.learning.rule_suggestions import suggest_rules
from starload.plans.learning.sql import (
    ACTUAL_DEMAND_SQL,
    KNOWN_CREDIT_SCORES_SQL,
    LAPSE_OUTCOMES_SQL,
)
from starload.plans.reports.sql import BUYER_ACTIVITY_SQL
from starload.sources.inputs import InputReader
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_multiset,
    customer,
    connect_duckdb,
    product,
    make_sale,
    write_inputs,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_credit_score_imputation_beats_mean_baseline(spark, data_dir):
    scores = as_pandas(learning.credit_score_imputation(spark, data_dir))
    train = scores[scores.role == "train"]
    test = scores[scores.role == "test"]
    error = np.linalg.norm(test.known_score - test.predicted_score)
    assert error <= 0.75 * np.linalg.norm(test.known_score - train.known_score.mean())


def test_lapse_model_meets_auc_threshold(spark, data_dir):
    test = as_pandas(
        learning.customer_lapse_model(spark, data_dir).where("role = 'test'")
    )
    lapsed_count = test.lapsed.sum()
    retained_count = (~test.lapsed).sum()
    rank_sum = test.lapse_probability.rank()[test.lapsed].sum()
    auc = (rank_sum - lapsed_count * (lapsed_count + 1) / 2) / (
        lapsed_count * retained_count
    )
    assert auc >= (0.72 if len(test) >= 1000 else 0.65)


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    buyers = as_pandas(learning.customer_segments(spark, data_dir))
    features = np.log1p(
        buyers[["recency_days", "order_count", "sales_value"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(buyers.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (features**2).sum().sum()
    assert list(
        features.sales_value.groupby(buyers.segment).mean().sort_values().index
    ) == [1, 2, 3, 4, 5]


def test_forecast_error_is_bounded_relative_to_daily_mean_baseline(spark, data_dir):
    forecasts = as_pandas(learning.category_demand_forecast(spark, data_dir))
    ((baseline_error,),) = (
        connect_duckdb(data_dir)
        .sql(ACTUAL_DEMAND_SQL)
        .aggregate("sum(abs(actual_lines - daily_mean))")
        .fetchall()
    )
    max_error_ratio = 0.75 if forecasts.actual_lines.sum() >= 20_000 else 1.1
    assert (
        forecasts.actual_lines - forecasts.forecast_lines
    ).abs().sum() <= max_error_ratio * baseline_error


@pytest.mark.parametrize(
    "job, sql, prediction, bounds",
    [
        (
            learning.credit_score_imputation,
            KNOWN_CREDIT_SCORES_SQL,
            "predicted_score",
            (0, 800),
        ),
        (
            learning.customer_lapse_model,
            LAPSE_OUTCOMES_SQL,
            "lapse_probability",
            (0, 1),
        ),
        (learning.customer_segments, BUYER_ACTIVITY_SQL, "segment", (1, 5)),
        (
            learning.category_demand_forecast,
            ACTUAL_DEMAND_SQL,
            "forecast_lines",
            (0, 1000),
        ),
    ],
    ids=["credit", "lapse", "segments", "demand"],
)
def test_predictions_are_in_range_for_edge_case_rows(
    spark, odd_dir, job, sql, prediction, bounds
):
    result_df = job(spark, odd_dir)
    deterministic_df = result_df.drop(prediction)
    assert_matches_sql(
        deterministic_df,
        odd_dir,
        f"SELECT {', '.join(deterministic_df.columns)} FROM ({sql})",
    )
    assert (
        result_df.where(col(prediction).between(*bounds)).count()
        == result_df.count()
        > 0
    )


def test_models_handle_single_customer(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, customer_load=[customer()], sales_load=[make_sale()]
    )
    assert_rows(
        learning.credit_score_imputation(spark, data_dir).select("known_score"),
        [(500,)],
    )
    assert learning.customer_lapse_model(spark, data_dir).first().lapse_probability in (
        0.5,
        1.0,
    )
    assert_rows(learning.customer_segments(spark, data_dir).select("segment"), [(1,)])


def test_data_after_cutoff_does_not_leak_into_predictions(spark, tmp_path):
    bath_product = product(product_category="bath")

    def get_predictions(name, future_sale_count, future_customer_count):
        past_sales = [
            make_sale(f"O{n}", customer_id=f"C{n % 30}", sales_timestamp=at(n * 3))
            for n in range(70)
        ]
        future_sales = [
            make_sale(
                f"L{n}", customer_id=f"C{n % 10}", sales_timestamp=at(340 + n % 20)
            )
            for n in range(future_sale_count)
        ]
        future_customers = [
            customer(f"C{n}", created_time=datetime(2023, 10, 1))
            for n in range(future_customer_count)
        ]
        tables = {
            "sales_load": past_sales + future_sales,
            "customer_load": future_customers,
            "product_load": [bath_product],
        }
        data_dir = write_inputs(tmp_path / name, **tables)
        return (
            collect_multiset(
                learning.customer_lapse_model(spark, data_dir),
                "customer_id",
                "lapse_probability",
            ),
            collect_multiset(
                learning.category_demand_forecast(spark, data_dir),
                "sales_date",
                "forecast_lines",
            ),
        )

    assert get_predictions("few", 10, 0) == get_predictions("many", 60, 10)


def test_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(10)
    normal_sales = [
        make_sale(
            f"O{n}",
            customer_id=f"C{n % 9}",
            quantity=rng.choice([1, 1, 2, 3]),
            unit_price=Decimal(9 + n % 2),
        )
        for n in range(4000)
    ]
    normal_sales += [
        make_sale(f"bulk {n}", customer_id="wholesaler", quantity=500)
        for n in range(20)
    ]
    normal_sales += [
        make_sale("no price", unit_price=None),
        make_sale("no signal", unit_price=None, quantity=None),
    ]
    anomalous_sales = [
        make_sale(
            "slipped price", unit_price=Decimal("1.00"), unit_cost=Decimal("0.60")
        ),
        make_sale("wrong cost", unit_cost=Decimal("60.00")),
        make_sale("huge quantity", quantity=500),
        make_sale("huge without a SKU", quantity=90_000, product_sku=None),
        make_sale("zero cost", unit_cost=Decimal(0)),
        make_sale("negative cost", unit_cost=Decimal(-6)),
        make_sale("negative price", unit_price=Decimal(-10)),
    ]
    unscored_sales = [
        make_sale("free", unit_price=Decimal(0)),
        make_sale("nameless", customer_id=None),
        normal_sales[0],
    ]
    data_dir = write_inputs(
        tmp_path,
        sales_load=normal_sales + anomalous_sales + unscored_sales,
        product_load=[product()],
    )
    scores_df = learning.sales_anomaly_scores(spark, data_dir)
    assert scores_df.count() == len(normal_sales) + len(anomalous_sales)
    assert_rows(
        scores_df.where("is_anomaly").select("order_id", "reason"),
        zip(
            (sale["order_id"] for sale in anomalous_sales),
            ("price", "cost", "quantity", "quantity", "cost", "cost", "price"),
        ),
    )


def test_anomaly_scores_are_finite_for_edge_case_rows(spark, odd_dir, hot_keys):
    scores = as_pandas(learning.sales_anomaly_scores(spark, odd_dir)).anomaly_score
    assert len(scores) and np.isfinite(scores).all() and (scores >= 0).all()


def test_suggested_rules_load_into_catalog_and_report_correct_failure_counts(
    spark, medium_dir
):
    inputs = InputReader(spark, medium_dir)
    suggestions_df = learning.audit_rule_suggestions(spark, medium_dir)
    catalog = RuleCatalog.from_rows(
        inputs.table(AUDIT_RULES).union(suggestions_df.select(*AUDIT_RULES.columns))
    )
    connection = connect_duckdb(medium_dir)
    for row in suggestions_df.collect():
        assert catalog[row.audit_rule_id].applies_to(get_feed_by_table(row.feed))
        failure_counts = connection.sql(
            f"SELECT count(*) FROM {row.feed} WHERE {row.sql_constraint}"
        ).fetchall()
        assert failure_counts == [(row.rows_failed,)]
        assert row.rows_newly_caught <= row.rows_failed <= 0.03 * row.rows_checked
    assert set(collect_multiset(suggestions_df, "kind")) == {
        ("required",),
        ("value_set",),
        ("range",),
    }


def test_infers_value_set_regardless_of_typo_cardinality(spark):
    package_type_expr = "CASE WHEN id % 100 = 0 THEN 'typo ' || id WHEN id % 2 = 0 THEN 'Box' ELSE 'Tin' END AS package_type"
    for row_count in (20_000, 120_000):
        suggestions = suggest_rules(
            conform_to_schema(
                spark.range(row_count).selectExpr(package_type_expr), PRODUCTS.delivered
            ),
            PRODUCTS,
            [],
        )
        assert "package_type NOT IN ('Box', 'Tin')" in [
            condition for _, _, _, condition, *_ in suggestions
        ]


def test_suggests_rules_only_for_violations_not_covered_by_catalog(spark, tmp_path):
    valid_customers = [
        customer(f"C{n}", customer_occupation_category=["Job", "Student"][n % 2])
        for n in range(200)
    ]
    invalid_customers = [
        customer("odd job", customer_occupation_category="jbo"),
        customer("odd gender", gender="x"),
    ]
    suggestions_df = learning.audit_rule_suggestions(
        spark, write_inputs(tmp_path, customer_load=valid_customers + invalid_customers)
    )
    assert_rows(
        suggestions_df.where("rows_failed > 0").select(
            "sql_constraint", "rows_newly_caught"
        ),
        [("customer_occupation_category NOT IN ('Job', 'Student')", 1)],
    )
