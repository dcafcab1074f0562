"""Compare each job's result with its reference SQL query, where one exists."""

import re
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from starload.jobs import JOB_MODULES, JOBS
from starload.operators.skew import HOT_KEY_ROWS_CONF_KEY
from tests.support import assert_matches_sql, run_checks_concurrently, write_inputs

SQL_BY_JOB = {
    name: sql
    for module in JOB_MODULES
    for name in module.__all__
    if (
        sql := getattr(
            import_module(f"{module.__name__}.sql"), f"{name.upper()}_SQL", None
        )
    )
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def assert_scalable(df):
    assert not UNSCALABLE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().sparkPlan().toString()
    )


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, small_dir):
        original_write = DataFrameWriter.parquet

        def check_plan_and_write(writer, *args, **kwargs):
            assert_scalable(writer._df)
            original_write(writer, *args, **kwargs)

        def check_job(name):
            result_df = JOBS[name](spark, small_dir)
            assert_scalable(result_df)
            assert_matches_sql(result_df, small_dir, SQL_BY_JOB[name])

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
            return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", SQL_BY_JOB)
    def test_matches_reference_sql_and_plans_are_scalable(self, outcomes, name):
        outcomes[name].result()


class TestOddRowsAndHotKeys:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, odd_dir):
        spark.conf.set(HOT_KEY_ROWS_CONF_KEY, "30")
        yield run_checks_concurrently(
            request,
            lambda name: assert_matches_sql(
                JOBS[name](spark, odd_dir), odd_dir, SQL_BY_JOB[name]
            ),
        )
        spark.conf.unset(HOT_KEY_ROWS_CONF_KEY)

    @pytest.mark.parametrize("name", SQL_BY_JOB)
    def test_matches_reference_sql(self, outcomes, name):
        outcomes[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def outcomes(cls, request, spark, tmp_path_factory):
        empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))

        def check_job(name):
            result_df = JOBS[name](spark, empty_dir)
            if name in SQL_BY_JOB:
                assert_matches_sql(result_df, empty_dir, SQL_BY_JOB[name])
            else:
                assert result_df.count() == (
                    41 if name == "approx_feed_cardinality" else 0
                )

        return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", JOBS)
    def test_returns_expected_result(self, outcomes, name):
        outcomes[name].result()
