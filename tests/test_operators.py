"""Tests that skew-aware operators match their native Spark equivalents and split hot keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lead, row_number, when

from ratinglake.operators.changes import apply_changes, capture_changes
from ratinglake.operators.dedup import count_duplicates, latest_per_key
from ratinglake.operators.sequences import OrderedGroups
from ratinglake.operators.skew import JoinSalter, skew_join, fits_broadcast, tiled_join
from tests.builders import make_df
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefghij"], [40, 20, *[1] * 10], k=300)
    rows = [(key, n, rng.randrange(9)) for n, key in enumerate(keys)]
    return make_df(spark, rows, "key string, n int, value int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_native_join(spark, lopsided, at_both_sizes, how):
    right_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, extra int",
    )
    assert_same_rows(
        skew_join(lopsided, right_df, ["key"], ["n"], how),
        lopsided.join(right_df, "key", how),
    )


def test_skew_join_rejects_join_types_that_preserve_replicated_side(lopsided):
    with pytest.raises(ValueError):
        skew_join(lopsided, lopsided, ["key"], ["n"], "full")


def test_salting_splits_hot_and_null_keys(lopsided, as_if_large):
    salter = JoinSalter.of(lopsided, ["key"])
    max_bucket_size = (
        salter.scatter(lopsided, ["n"])
        .groupBy(*salter.keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size < 40


def test_splits_any_number_of_hot_keys(spark, as_if_large):
    df = spark.range(60_000).select(
        (col("id") % 1_500).alias("key"), col("id").alias("n")
    )
    right_df = spark.range(1_400).toDF("key")
    salts = (
        JoinSalter.of(df, ["key"])
        .scatter(df, ["n"])
        .groupBy("key")
        .agg(count_distinct("_salt").alias("salts"))
    )
    assert salts.where("salts > 1").count() == 1_500
    assert_same_rows(
        skew_join(df, right_df, ["key"], ["n"], "inner"), df.join(right_df, "key")
    )
    assert (
        tiled_join(df, df.toDF("key", "m"), ["key"], "n", "m").count()
        == 1_500 * 40 * 40
    )
    numbered = OrderedGroups.of(df, ["key"], ["n"]).with_position("position").to_frame()
    assert numbered.where("position = n DIV 1500 + 1").count() == 60_000


def test_only_small_dataframes_fit_broadcast(spark):
    assert fits_broadcast(spark.range(10)) and not fits_broadcast(spark.range(10**9))


def test_tiled_join_matches_native_join(lopsided, at_both_sizes):
    right_df = lopsided.where("value < 3").toDF("key", "m", "other_value")
    assert_same_rows(
        tiled_join(lopsided, right_df, ["key"], "n", "m"),
        lopsided.join(right_df, "key"),
    )


def test_ordered_groups_match_native_window_functions(lopsided, at_both_sizes):
    actual = (
        OrderedGroups.of(lopsided, ["key"], ["n"])
        .where(~col("n").between(100, 200))
        .with_position("position")
        .with_running_sum("total", col("value"))
        .with_previous("previous", "value")
        .with_next("next", "total")
        .with_last_match("zero", col("value") == 0)
        .to_frame()
        .select("n", "position", "total", "previous.value", "next.total", "zero.n")
    )
    window = Window.partitionBy("key").orderBy("n")
    expected = (
        lopsided.where(~col("n").between(100, 200))
        .withColumn("total", F.sum("value").over(window))
        .select(
            "n",
            row_number().over(window),
            "total",
            lag("value").over(window),
            lead("total").over(window),
            F.max(when(col("value") == 0, col("n"))).over(window),
        )
    )
    assert_same_rows(actual.collect(), expected.collect())


def test_ordered_groups_split_large_groups_into_slices(lopsided, as_if_large):
    slice_sizes = (
        OrderedGroups.of(lopsided, ["key"], ["n"]).rows.groupBy("key", "_slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 50


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    versions = [("a", 1, "x"), ("a", 2, None), (None, 3, "y"), (None, 4, "z")]
    df = make_df(spark, versions, "key string, seq int, value string")
    assert_same_rows(
        latest_per_key(df, ["key"], ["seq"]), [("a", 2, None), (None, 4, "z")]
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [(["a", None], (2, 2, False)), ([None, None], (2, 1, True)), ([], (0, 0, False))],
)
def test_count_duplicates_treats_null_keys_as_equal(spark, keys, expected):
    assert_same_rows(
        count_duplicates(make_df(spark, zip(keys), "key string"), "key"), [expected]
    )


def test_applying_captured_changes_reproduces_new_table(spark):
    nan = float("nan")
    schema = "id string, fans int, stars double"
    old_df = make_df(spark, [("u1", 1, 2.0), ("u2", 2, 2.0), ("u3", None, nan)], schema)
    new_df = make_df(
        spark, [("u1", None, 2.0), ("u3", None, nan), ("u4", None, None)], schema
    )
    changes = capture_changes(old_df, new_df, ["id"])
    expected = [
        ("u1", "update", "fans"),
        ("u2", "delete", None),
        ("u4", "insert", None),
    ]
    assert_same_rows(changes.select("id", "op", "changed_fields"), expected)
    assert_same_rows(apply_changes(old_df, changes, ["id"]), new_df)
