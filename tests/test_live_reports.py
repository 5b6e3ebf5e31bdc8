"""Tests that streaming jobs match the batch result across incremental runs and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratinglake.entities import REVIEW
from ratinglake.jobs import JOBS
from ratinglake.sources.dataset import Dataset
from ratinglake.sources.tables import Table
from ratinglake.specs import build_sql_spec
from ratinglake.streaming.ratings import LiveBusinessRating
from ratinglake.streaming.runner import MAX_ROWS_PER_COMMIT_SETTING
from tests.builders import records
from tests.comparing import assert_matches_sql, assert_same_rows

SEQ_ORDERED_STREAMS = [
    "stream_change_feed",
    "stream_review_dedup",
    "stream_negative_streak_alerts",
]
STREAMED_TABLES = {
    "stream_change_feed": ["business_records"],
    "stream_review_dedup": ["review_records"],
    "stream_negative_streak_alerts": ["review_records"],
    "stream_daily_sentiment": ["review_records"],
    "stream_live_business_rating": ["review_records"],
    "stream_reviewer_sessions": ["review_records"],
    "stream_trending_businesses": ["review_records"],
    "stream_early_review_match": ["review_records", "business_records"],
    "stream_review_enrich": ["review_messages"],
    "stream_topic_health": ["business_messages", "review_messages", "user_messages"],
    "business_stream_ingest": ["business_messages"],
    "user_stream_ingest": ["user_messages"],
}
NUM_RUNS = 3


def write_incremental_input(
    source_dir: Path, target_dir: Path, job_name: str, run_index: int
) -> None:
    """Write this run's third of each streamed table. Static tables are written in full on the first run."""
    for table_path in source_dir.iterdir():
        table = pq.read_table(table_path)
        if table_path.stem in STREAMED_TABLES[job_name]:
            size = len(table) // NUM_RUNS + 1
            table = (
                table.sort_by("seq") if job_name in SEQ_ORDERED_STREAMS else table
            ).slice(run_index * size, size)
        elif run_index > 0:
            continue
        (target_dir / table_path.name).mkdir(parents=True, exist_ok=True)
        pq.write_table(table, target_dir / table_path.name / f"run-{run_index}.parquet")


def inject_crash_after_first_write(patch) -> None:
    original_append = Table.append

    def append_and_crash(*args, **kwargs):
        original_append(*args, **kwargs)
        raise OSError("made-up failure")

    patch.setattr(Table, "append", append_and_crash)


@pytest.mark.parametrize("name", SEQ_ORDERED_STREAMS)
def test_out_of_order_backlog_is_committed_in_sequence_ranges(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    spark.conf.set(
        MAX_ROWS_PER_COMMIT_SETTING, 40 if name == "stream_change_feed" else 150
    )
    try:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            inject_crash_after_first_write(patch)
            JOBS[name](spark, awkward_dir, str(tmp_path))
    finally:
        spark.conf.unset(MAX_ROWS_PER_COMMIT_SETTING)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, str(tmp_path)),
        build_sql_spec(JOBS[name]),
        awkward_dir,
    )
    assert list(tmp_path.glob("streams/*/*/batches-000000001-*"))


def test_retried_batch_and_backfill_are_not_double_counted(
    spark, tmp_path, monkeypatch
):
    def make_reviews(*stars_by_id: tuple[str, int]):
        return records(
            spark,
            REVIEW,
            [
                {"review_id": key, "business_id": "b", "stars": n}
                for key, n in stars_by_id
            ],
        )

    make_reviews(("r1", 1), ("r2", 2)).write.parquet(
        str(tmp_path / "review_records.parquet")
    )
    report = LiveBusinessRating(spark, str(tmp_path / "report"))
    stream = Dataset(spark, str(tmp_path)).record_stream(REVIEW)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        inject_crash_after_first_write(patch)
        report.run(stream)
    report.update(report.prepare(make_reviews(("r1", 1), ("r3", 5))), "backfill")
    assert_same_rows(report.run(stream).select("reviews", "star_sum"), [(3, 8)])


def test_state_store_settings_do_not_leak_into_the_session(spark, awkward_dir):
    JOBS["stream_trending_businesses"](spark, awkward_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
