"""Test that splitting hot keys distributes their rows across tasks without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from starload.operators.frames import create_literal_df
from starload.operators.quantiles import compute_ntile_boundaries
from starload.operators.skew import (
    HOT_KEY_ROWS_CONF_KEY,
    HotKeys,
    salted_join,
    tiled_join,
)
from starload.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    lead_value,
    min_value,
    lag_value,
    total_before,
)
from starload.sources.scratch import materialize
from tests.support import assert_rows, collect_multiset


@pytest.fixture
def wide_shuffle(configure):
    """Simulate a cluster shuffle with many partitions, no adaptive coalescing and no automatic broadcast joins."""
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS_CONF_KEY, 1000)


def largest_task_share(df):
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    partition_sizes = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    keys = ["hot"] * 90 + [None] * 40 + ["unmatched"] * 40 + ["cold", "other"]
    df = create_literal_df(
        spark, [(key, i % 3) for i, key in enumerate(keys)], "key string, n int"
    )
    lookup_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, found int"
    )
    assert len(HotKeys.of(df, ["key"]).sizes) == 3
    assert collect_multiset(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_join_key_types(spark, hot_keys):
    with pytest.raises(TypeError):
        salted_join(
            create_literal_df(spark, [(1,)] * 40, "key int"),
            create_literal_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_salted_join_distributes_hot_key_across_partitions(spark, wide_shuffle):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(30_000).toDF("key")
    assert largest_task_share(df.join(lookup_df, "key")) > 1 / 3
    assert largest_task_share(salted_join(df, lookup_df, ["key"], "inner")) < 0.1


def test_timeline_annotations_match_native_window_functions(spark, either_layout):
    rng = random.Random(1)
    times = rng.sample(range(1000), 120)
    rows = [
        (rng.choice("aaaabc"), time, rng.choice([None, 1, 5, -2])) for time in times
    ] + [("d", 0, None)]
    df = create_literal_df(spark, rows, "key string, time int, value int")
    time = col("time")
    value = col("value")
    window = Window.partitionBy("key").orderBy("time")
    annotated_df = Timeline.of(df, ["key"], "time").annotate(
        df,
        before=lag_value(time),
        after=lead_value(time),
        least=min_value(value),
        so_far=total_before(value),
    )
    expected_df = df.select(
        "*",
        lag(time).over(window),
        lead(time).over(window),
        F.min(value).over(Window.partitionBy("key")),
        coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        ),
    )
    assert collect_multiset(annotated_df.drop(SLICE_COLUMN)) == collect_multiset(
        expected_df
    )


def test_timeline_slices_stay_balanced_with_skewed_timestamps(spark, wide_shuffle):
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", "if(id < 100, id * 1000000, id) AS time"
    )
    annotated_df = Timeline.of(df, ["key"], "time").annotate(
        df, before=lag_value(col("time"))
    )
    assert largest_task_share(annotated_df.filter("before IS NOT NULL")) < 0.15


def test_timeline_materializes_only_hot_key_rows(spark, hot_keys, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("starload.operators.timeline.materialize", materialize_spy)
    df = spark.range(300).selectExpr("if(id < 100, 0, id DIV 2) AS key", "id AS time")
    timeline = Timeline.of(df, ["key"], "time")
    time = col("time")
    annotated_df = timeline.annotate(
        timeline.annotate(df, before=lag_value(time)), after=lead_value(time)
    )
    window = Window.partitionBy("key").orderBy("time")
    assert collect_multiset(annotated_df.drop(SLICE_COLUMN)) == collect_multiset(
        df.select("*", lag(time).over(window), lead(time).over(window))
    )
    assert [materialized_df.count() for materialized_df in materialized_dfs] == [100]


def test_chained_annotations_scan_non_hot_keys_once(spark, hot_keys, capsys):
    df = spark.range(300).selectExpr("if(id < 100, 0, id DIV 2) AS key", "id AS time")
    timeline = Timeline.of(df, ["key"], "time")
    time = col("time")
    timeline.annotate(
        timeline.annotate(df, before=lag_value(time)), after=lead_value(time)
    ).explain()
    assert capsys.readouterr().out.count("Range (") == 1


def test_as_of_join_matches_brute_force(spark, either_layout):
    rng = random.Random(2)
    keys = rng.choices(["a", "a", "b", "c", None], k=200)
    events = [(key, rng.choice([None, 20, 20, rng.randrange(40)])) for key in keys]
    versions = sorted(
        {(rng.choice("aab"), rng.randrange(5, 40)) for _ in range(12)} | {("a", 20)}
    )
    events_df = create_literal_df(spark, events, "key string, time int")
    versions_df = create_literal_df(spark, versions, "key string, time int").withColumn(
        "since", col("time")
    )

    def get_latest_version_start(key, time):
        return max(
            (
                start
                for version_key, start in versions
                if version_key == key and time is not None and start <= time
            ),
            default=None,
        )

    joined_df = Timeline.of(events_df, ["key"], "time").as_of(
        events_df, versions_df, "since"
    )
    assert_rows(
        joined_df,
        [(key, time, get_latest_version_start(key, time)) for key, time in events],
    )


@pytest.mark.parametrize("time", ["id", "7L", "CAST(NULL AS BIGINT)"])
def test_as_of_join_distributes_hot_key_even_with_constant_or_null_timestamps(
    spark, wide_shuffle, time
):
    events_df = spark.range(20_000).selectExpr("'hot' AS key", f"{time} AS time", "id")
    versions_df = create_literal_df(
        spark, [("hot", 0, "x")], "key string, time bigint, state string"
    )
    joined_df = Timeline.of(events_df, ["key"], "time").as_of(
        events_df, versions_df, "state"
    )
    valid_df = joined_df.filter(
        "state IS NOT DISTINCT FROM if(time IS NULL, NULL, 'x')"
    )
    assert valid_df.count() == 20_000
    assert largest_task_share(valid_df) < 0.15


@pytest.mark.parametrize(
    "values",
    [[3], [1, 2, 3], [7] * 9 + [8], list(range(23)), [0] * 10 + list(range(-5, 20))],
)
def test_ntile_boundaries_are_order_statistics(spark, either_layout, values):
    df = create_literal_df(spark, [(value,) for value in values], "value int")
    boundaries = compute_ntile_boundaries(df, {"only": col("value")}, 5)["only"]
    for value in values:
        assert sum(value > boundary for boundary in boundaries) == 5 * sum(
            other < value for other in values
        ) // len(values)


def test_tiled_join_distributes_key_skewed_on_both_sides(spark, wide_shuffle):
    left_df, right_df = (
        spark.range(2_010).selectExpr("greatest(id, 1999) AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_counts_df = (
        tiled_join(left_df, right_df, ["key"]).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 2_000**2 + 10 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
