"""Tests that compare incremental star schema loads with a full rebuild."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_distinct, explode

from ratinglake.entities import BUSINESS, REVIEW, USER
from ratinglake.functions.times import utc
from ratinglake.operators.skew import HotKeys
from ratinglake.plans.star_schema import (
    BACKFILL_TIMES,
    ReferentialIntegrityError,
    Dimension,
    StarSchema,
    star_schema_load,
)
from ratinglake.sources.tables import KeyedTable
from tests.builders import make_df, records
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.metering import metered
from tests.test_live_reports import inject_crash_after_first_write

DENORMALIZED_FACTS_SQL = """
WITH runs(run_no, cut) AS (VALUES (1, TIMESTAMP '2022-01-01'), (2, TIMESTAMP '2023-01-01'), (3, TIMESTAMP 'infinity')),
{tables}
SELECT run_no, review_id, review.stars,
    CASE WHEN strftime(try_cast(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN try_cast(replace(date[:10], '-', '') AS INT) ELSE 0 END AS date_key,
    {members}
FROM review LEFT JOIN business USING (run_no, business_id) LEFT JOIN "user" USING (run_no, user_id)
""".format(
    tables=", ".join(
        f""""{name}" AS (
            SELECT * FROM {name}_records JOIN runs ON timezone('UTC', arrived_at) < cut WHERE {name}_id IS NOT NULL
            QUALIFY seq = max(seq) OVER (PARTITION BY run_no, {name}_id))"""
        for name in ("review", "business", "user")
    ),
    members=", ".join(
        f"""{name}_id, "{name}".name AS {name}_name, CASE WHEN {name}_id IS NULL THEN 'none'
            WHEN "{name}".seq IS NULL THEN 'placeholder' ELSE 'known' END AS {name}_status"""
        for name in ("business", "user")
    ),
)


def run_single_load(
    star: StarSchema, reviews: list[dict], members: list[dict]
) -> dict[str, int]:
    tables = ((REVIEW, reviews), (BUSINESS, members), (USER, members))
    star.load(
        {
            entity.name: records(star.facts.spark, entity, rows)
            for entity, rows in tables
        },
        utc("2025-01-01"),
    )
    return star.state_after(utc("2025-01-01"))


def test_each_run_matches_full_rebuild_with_stable_surrogate_keys(spark, sample_dir):
    wide_df = star_schema_load(spark, sample_dir)
    assert_matches_sql(
        wide_df.drop("business_key", "user_key"), DENORMALIZED_FACTS_SQL, sample_dir
    )
    for name in ("business", "user"):
        keys, ids = zip(
            *wide_df.select(f"{name}_key", f"{name}_id").distinct().collect()
        )
        assert len(set(keys)) == len(set(ids)) == len(keys)
        assert all(
            key > 0 if record_id is not None else key == 0
            for key, record_id in zip(keys, ids)
        )
    status_counts = wide_df.groupBy("user_key").agg(
        count_distinct("user_status").alias("n")
    )
    assert not status_counts.where("n = 2").isEmpty()


def test_load_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        inject_crash_after_first_write(patch)
        star_schema_load(spark, awkward_dir, str(tmp_path))
    resumed = star_schema_load(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        resumed.drop("business_key", "user_key"), DENORMALIZED_FACTS_SQL, awkward_dir
    )
    rows = collect_sorted_rows(resumed)
    batch_dirs = set(tmp_path.rglob("batches-*"))
    assert_same_rows(star_schema_load(spark, awkward_dir, str(tmp_path)), rows)
    assert set(tmp_path.rglob("batches-*")) == batch_dirs


def test_orphan_facts_are_not_written(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(Dimension, "load", lambda *_: None)
    with pytest.raises(ReferentialIntegrityError):
        star_schema_load(spark, sample_dir, str(tmp_path), BACKFILL_TIMES)
    assert not list(tmp_path.rglob("batches-*"))


def test_unchanged_fact_is_joined_once_across_runs(spark, tmp_path, as_if_large):
    early_fact = {
        "arrived_at": utc("2021-01-01"),
        "business_id": "id0",
        "user_id": "id0",
    }
    late_members = [{"arrived_at": utc("2023-06-01"), "name": "Late"}]
    for entity, rows in (
        (REVIEW, [early_fact] * 2_000),
        (BUSINESS, late_members),
        (USER, late_members),
    ):
        records(spark, entity, rows).write.parquet(
            f"{tmp_path}/{entity.name}_records.parquet"
        )
    wide_df = star_schema_load(spark, str(tmp_path)).select(
        "run_no", "business_name", "user_status"
    )
    with metered(spark, tmp_path / "log") as metrics:
        assert_same_rows(
            wide_df,
            [(1, None, "placeholder"), (2, None, "placeholder"), (3, "Late", "known")]
            * 2_000,
        )
    assert 0 < metrics.shuffled_rows < 4 * 2_000


def test_reviews_are_not_rescanned_per_dimension(spark, tmp_path):
    for entity, rows in (
        (REVIEW, [{"business_id": "id0", "user_id": "id0"}] * 2_000),
        (BUSINESS, [{}]),
        (USER, []),
    ):
        records(spark, entity, rows).write.parquet(
            f"{tmp_path}/{entity.name}_records.parquet"
        )
    with metered(spark, tmp_path / "log") as metrics:
        assert (
            len(
                star_schema_load(
                    spark, str(tmp_path), run_times=[utc("2025-01-01")]
                ).collect()
            )
            == 2_000
        )
    # Expected scans: IDs for each dimension, facts, fact validation, fact merge, then the result's hot keys and rows.
    assert 0 < metrics.rows_read < 8 * 2_000


def test_hot_duplicate_and_null_ids_are_salted_and_map_to_one_member(
    spark, tmp_path, monkeypatch, as_if_large
):
    hashes_by_column, original_mark = {}, HotKeys.mark

    def mark_spy(hot_keys, *args):
        hashes_by_column.setdefault(hot_keys.keys[0], set()).update(hot_keys.listed)
        return original_mark(hot_keys, *args)

    monkeypatch.setattr(HotKeys, "mark", mark_spy)
    star = StarSchema(spark, str(tmp_path))
    members = [
        {"business_id": key, "user_id": key, "name": f"v{seq}"}
        for seq, key in enumerate([*"aaaa", None])
    ]
    state = run_single_load(star, [{"business_id": "b"}] * 4, members)
    wide_df = star.wide_facts([state]).select(
        "business_key", "business_status", "user_key", "user_status"
    )
    assert_same_rows(wide_df, [(2, "placeholder", 0, "none")] * 4)
    stored = star.dimensions[0].versions().select("business_key", "business_id", "name")
    assert_same_rows(stored, [(0, None, None), (1, "a", "v3"), (2, "b", None)])
    hot_key_counts = {
        column: len(hashes) for column, hashes in hashes_by_column.items()
    }
    assert hot_key_counts == {
        "business_id": 2,
        "user_id": 2,
        "business_key": 1,
        "user_key": 1,
    }


def test_rejects_duplicate_surrogate_key_referenced_by_fact(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    for dimension in star.dimensions:
        duplicate_key_rows = [
            {dimension.entity.key: record_id, dimension.surrogate: 7}
            for record_id in "ab"
        ]
        dimension.upsert(make_df(spark, duplicate_key_rows, dimension.read().schema))
    with pytest.raises(
        ReferentialIntegrityError, match="dim_user has 2 members with key 7"
    ):
        run_single_load(star, [{"user_id": "a"}], [])


def test_multi_version_read_matches_individual_reads(spark, tmp_path):
    schema = "id string, seq int"
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["seq"])
    assert table.read_each([0], "reads").isEmpty()
    table.upsert(make_df(spark, [("a", 5), ("b", 1), (None, 1)], schema))
    table.upsert(
        make_df(spark, [("a", 4), ("b", 2), (None, 2)], schema),
        delete_if=col("id") == "b",
    )
    table.compact()
    table.upsert(make_df(spark, [("a", 5), ("b", 3)], schema))
    table.replace(make_df(spark, [("a", 1)], schema))
    expected = [
        (before + 1, *row)
        for before in range(5)
        for row in collect_sorted_rows(table.read(before))
    ]
    assert_same_rows(
        table.read_each(range(5), "reads").select(explode("reads"), "id", "seq"),
        expected,
    )
