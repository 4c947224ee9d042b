"""Tests for the shared operators against plain Python, covering the code paths for large and skewed tables."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.operators import columns, ordered
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frequent import frequent_keys
from tallyhouse.operators.joins import (
    left_join_children,
    lookup_join,
    id_range_predicate,
    filter_new_records,
)
from tallyhouse.session import session_settings
from tests.support import assert_rows, get_physical_plan, table

SKEW_JOIN_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def events():
    rng = random.Random(0)
    return [
        (rng.choice(["hot", "hot", None, f"k{n % 7}"]), n, rng.choice([None, -3, 1, 5]))
        for n in range(300)
    ]


@pytest.fixture
def skewed(spark):
    df = spark.range(0, 120_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS payload")


def group_by_key(events):
    return [
        [event for event in events if event[0] == key]
        for key in {event[0] for event in events}
    ]


def test_running_totals_accumulate_across_slices(spark, events, as_if_large):
    df = table(spark, "key string, at int, amount int", events)
    expected = [
        (*e, total)
        for group in group_by_key(events)
        for e, total in zip(group, accumulate(e[2] or 0 for e in group))
    ]
    assert_rows(
        ordered.running_totals(df, ["key"], ["at"], {"total": col("amount")}), expected
    )


def test_global_row_numbers_are_contiguous(spark, events, as_if_large):
    df = table(spark, "key string, at int, amount int", events).select("at")
    assert_rows(
        ordered.number_rows(df, [], [desc("at")], "id", after=10),
        [(n, 310 - n) for n in range(300)],
    )
    assert ordered.number_rows(df.limit(0), [], ["at"], "id").isEmpty()


@pytest.mark.parametrize("limit", [0, 1, 12])
def test_first_per_key_returns_top_n_rows(spark, events, as_if_large, limit):
    df = table(spark, "key string, at int, amount int", events)
    expected = [
        (*event, rank)
        for group in group_by_key(events)
        for rank, event in enumerate(group[:limit], 1)
    ]
    assert_rows(ordered.first_per_key(df, ["key"], ["at"], limit, "rank"), expected)


def test_latest_per_key_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        ordered.latest_per_key(skewed, ["key"], ["payload"])
    )


def test_lookup_join_does_not_match_null_keys(spark):
    facts_df = table(spark, "a int, b int", [(1, 1), (1, 1), (1, None), (2, 2)])
    lookup_df = table(
        spark, "a int, b int, name string", [(1, 1, "one"), (1, None, "none")]
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, ["a", "b"], "left"),
        [(1, 1, "one")] * 2 + [(1, None, None), (2, 2, None)],
    )
    assert_rows(
        lookup_join(facts_df, lookup_df, ["a", "b"], "left_anti"), [(1, None), (2, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_between_aggregations_splits_skewed_partition(spark, skewed, how):
    with session_settings(spark, SKEW_JOIN_CONFIG):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], how)
        result_df = joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        assert len(result_df.collect()) == 80_000
        assert "skew=true" in get_physical_plan(result_df)


def test_left_join_children_splits_skewed_partition(spark, skewed):
    with session_settings(spark, SKEW_JOIN_CONFIG):
        result_df = left_join_children(spark.range(10), skewed, "id", "key")
        assert_rows(
            result_df, spark.range(10).join(skewed, col("id") == col("key"), "left")
        )
        assert "skew=true" in get_physical_plan(result_df)


def test_filter_new_records_uses_null_safe_equality(spark):
    batch_df = table(spark, "id int, amount int", [(2, None), (3, 1), (4, None)])
    existing_df = table(
        spark, "id int, amount int", [(1, 1), (2, None), (3, 2), (4, 0)]
    )
    assert_rows(
        filter_new_records(batch_df, existing_df, ["id", "amount"]), [(3, 1), (4, None)]
    )
    assert filter_new_records(batch_df.limit(0), existing_df, ["id"]).isEmpty()


def test_frequent_keys_threshold_is_inclusive(spark):
    df = table(spark, "key int", [(1,)] * 7 + [(2,)] * 6 + [(n,) for n in range(3, 90)])
    assert_rows(frequent_keys(df, ["key"], 0.07), [(1, 7, 100)])


def test_connected_components_handles_long_chain_star_and_cycle(spark, as_if_large):
    nodes = random.Random(0).sample(range(-500, 500), 130)
    chain = nodes[:80]
    star = nodes[80:120]
    cycle = nodes[120:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(table(spark, "a bigint, b bigint", edges + edges[:5])),
        expected,
    )


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(table(spark, "a bigint, b bigint", [(1, 1)])).isEmpty()


def test_structs_are_flattened_one_level(spark):
    nested_df = spark.sql(
        "SELECT 1 AS `row.id`, struct(1 AS x) AS Kept, struct(2 AS PartName, struct(3 AS y) AS b) AS Part"
    )
    flat_df = columns.flatten_structs(nested_df, keep=["Kept"])
    assert flat_df.columns == ["row.id", "Kept", "Part_PartName", "Part_b"]
    assert columns.snake_case_columns(flat_df).columns == [
        "row.id",
        "kept",
        "part_part_name",
        "part_b",
    ]
    assert_rows(flat_df, [(1, (1,), 2, (3,))])


def test_outlier_id_does_not_widen_id_range_predicate(spark):
    batch_df = table(spark, "id bigint", [(3,), (None,), (90_000,), (90_004,)])
    assert (
        spark.range(100_000).filter(id_range_predicate(batch_df, "id")).count() == 1 + 5
    )


def test_standardize_timestamps_formats_ntz_and_ltz_as_utc_strings(spark):
    timestamp = "2024-03-10 02:30:00"
    df = spark.sql(
        f"SELECT TIMESTAMP_NTZ '{timestamp}.9' AS a, TIMESTAMP '{timestamp}.9Z' AS b, 1 AS c"
    )
    assert_rows(columns.standardize_timestamps(df), [(timestamp, timestamp, 1)])
