import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from tests.comparison import assert_same_rows, reference_trim_outliers
from tests.plans import get_query_plan
from tripdock.frames import create_local_df
from tripdock.operators import selection
from tripdock.operators.bags import bag_difference, find_duplicates
from tripdock.operators.lookups import join_lookup
from tripdock.operators.positions import with_row_numbers, with_previous_value
from tripdock.operators.selection import (
    exclude_values,
    top_n_per_group,
    semi_join,
    preview,
    sample_per_group,
)
from tripdock.operators.trimming import trim_outliers


def test_preview_sorts_only_when_requested(spark):
    rows = [(None, "a"), (2, "b"), (2, "a"), (2, "a"), (1, None)]
    df = create_local_df(spark, rows, "n int, s string")
    assert preview(df, 3, ["n"]).collect() == [(1, 1, None), (2, 2, "a"), (3, 2, "a")]
    assert [row.row_no for row in preview(df, 2).collect()] == [1, 2]
    assert (preview(df, 0).columns, preview(df, 0).count()) == (["row_no", "n", "s"], 0)


def test_exclude_values_drops_nulls_unless_exclusion_list_is_empty(spark):
    df = create_local_df(spark, zip([None, "", "N", "n", "Y"]), "flag string")
    assert exclude_values(df, "flag", ["N", "Y"]).collect() == [("",), ("n",)]
    assert exclude_values(df, "flag", []).count() == 5


@pytest.mark.parametrize(("max_listed_keys", "is_joined"), [(10, False), (2, True)])
def test_semi_join_returns_same_rows_via_filter_or_join(
    spark, monkeypatch, max_listed_keys, is_joined
):
    monkeypatch.setattr(selection, "MAX_LISTED_KEYS", max_listed_keys)
    df = spark.range(6).selectExpr("id", "nullif(id, 0) AS key")
    matched_df = semi_join(
        df, create_local_df(spark, zip([None, 1, 1, 4, 9]), "key bigint"), "key"
    )
    assert sorted(matched_df.collect()) == [(1, 1), (4, 4)]
    assert ("Join" in get_query_plan(matched_df)) == is_joined


@pytest.mark.parametrize("max_broadcast_rows", [10, 2])
def test_join_lookup_spreads_skewed_key_across_partitions(
    spark, setting, max_broadcast_rows
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    df = spark.range(0, 900, 1, 8).selectExpr("IF(id < 3, id, 7) AS key", "id")
    lookup_df = create_local_df(
        spark, [(7, "hot"), (1, "a"), (1, "b")], "key bigint, label string"
    )
    joined_df = join_lookup(df, lookup_df, "key", "id", max_broadcast_rows)
    expected = [
        (1, 1, "a"),
        (1, 1, "b"),
        *((7, row_id, "hot") for row_id in range(3, 900)),
    ]
    assert_same_rows(joined_df.collect(), expected)
    assert ("Broadcast" in get_query_plan(joined_df)) == (max_broadcast_rows == 10)
    partition_sizes = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert max(partition_sizes.values()) < 200


def test_top_n_per_group_ranks_across_partitions(spark):
    df = spark.range(0, 5000, 1, 20).selectExpr(
        "-id AS id", "IF(id < 2, 'small', 'hot') AS key"
    )
    top_df = top_n_per_group(df, ["key"], ["id"], 3)
    hot_key_rows = [(-4999, "hot", 1), (-4998, "hot", 2), (-4997, "hot", 3)]
    assert_same_rows(
        top_df.collect(), [*hot_key_rows, (-1, "small", 1), (0, "small", 2)]
    )
    assert "3, Partial" in get_query_plan(top_df)


def test_sample_is_uniform_and_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(4000).selectExpr("id", "'file' AS key")

    def draw_sample(input_df, seed=0):
        return sorted(
            row.id
            for row in sample_per_group(input_df, ["key"], "id", 400, seed).collect()
        )

    sampled_ids = draw_sample(df)
    assert sampled_ids == draw_sample(df.repartition(7)) != draw_sample(df, seed=1)
    monkeypatch.setattr(selection, "MAX_CHOSEN_IDS", 10)
    assert draw_sample(df) == sampled_ids
    assert len(set(sampled_ids)) == 400
    assert all(
        60 <= count <= 140
        for count in np.bincount(np.array(sampled_ids) // 1000, minlength=4)
    )


def test_bag_difference_compares_occurrence_counts(spark):
    rng = random.Random(1)
    before, after = (
        [tuple(rng.choices([None, "", "a"], k=2)) for _ in range(30)] for _ in "ab"
    )
    dfs = [
        create_local_df(spark, rows, "x string, y string") for rows in (before, after)
    ]
    n_before = Counter(before)
    n_after = Counter(after)
    assert_same_rows(
        bag_difference(*dfs).collect(),
        [
            (*row, n_before[row], n_after[row])
            for row in n_before | n_after
            if n_before[row] != n_after[row]
        ],
    )


def test_find_duplicates_counts_occurrences_and_distinct_sources(spark):
    rows = [(None, 1, "a"), (2, 2, "a")] * 2 + [(None, 1, "b"), (1, None, "a")]
    duplicates_df = find_duplicates(
        create_local_df(spark, rows, "x int, y int, o string"), ["x", "y"], "o"
    )
    assert_same_rows(duplicates_df.collect(), [(None, 1, 3, 2), (2, 2, 2, 1)])


@pytest.mark.parametrize("span_bits", [2, 16])
def test_row_numbers_are_consecutive_from_one_despite_gaps(spark, span_bits):
    rng = random.Random(2)
    groups = {
        "dense": rng.sample(range(-60, 60), 100),
        "sparse": [-(2**63), 2**63 - 1, *rng.sample(range(2**62), 50)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "key string, n bigint")
    numbered_df = with_row_numbers(df, "key", "n", span_bits)
    expected = [
        (key, value, sorted(groups[key]).index(value) + 1) for key, value in rows
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_previous_value_is_found_across_buckets_and_gaps(spark):
    groups = {"a": [1, 2, 9, 10, 57, 58, 59], "b": [3, 11]}
    rows = [
        (key, value) for key, values in groups.items() for value in reversed(values)
    ]
    df = create_local_df(spark, rows, "key string, n bigint")
    value_col = col("n")
    lagged_df = with_previous_value(
        df, "key", value_col, floor(value_col / 10), value_col
    )
    expected = [
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [None, *values])
    ]
    assert_same_rows(lagged_df.collect(), expected)


def test_trim_outliers_matches_reference_implementation(spark):
    rng = random.Random(3)
    groups = {
        "heavy tail": [round(rng.paretovariate(1.1), 1) for _ in range(2000)],
        "far from zero": [1e9 + rng.random() for _ in range(200)] + [1e9 + 50],
        "absurd outlier": [rng.random() for _ in range(200)] + [-1e18, 40.0],
        "all equal": [0.1] * 100,
        "equal but one": [0.1] * 100 + [0.2],
        "single": [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    trimmed_df = trim_outliers(
        create_local_df(spark, rows, "key string, value double"), ["key"], 6
    )
    assert_same_rows(
        trimmed_df.collect(),
        [(key, *reference_trim_outliers(v)) for key, v in groups.items()],
    )
