"""Tests for change data capture (CDC) from a streaming consumer and repair replay. Malformed messages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from ratinglake.entities import USER
from ratinglake.operators.typed_json import decode_items
from ratinglake.plans.change_capture import apply_change_feed, open_item_table
from ratinglake.plans.replication import compute_net_changes, replicate
from ratinglake.sources.dataset import CHANGE_SCHEMA
from ratinglake.sources.topics import FolderTopic
from ratinglake.streaming.replication import (
    CdcTable,
    CapturingConsumer,
    Replica,
    ReplicaMismatchError,
)
from tests.builders import START_TIME, make_df, make_message, messages
from tests.comparing import assert_same_rows
from tests.metering import metered
from tests.test_consumers import make_user_message


def test_change_feed_records_each_change_exactly_once_and_rebuilds_table(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    replica = Replica(spark, f"{tmp_path}/replica", USER)
    consumer = CapturingConsumer(
        spark, USER, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/feed"
    )

    def run_batch(*rows: dict) -> None:
        topic.replay(messages(spark, *rows))
        replicate(consumer, topic.subscribe(), f"{tmp_path}/checkpoint", replica)

    run_batch(
        make_user_message(1, "changed", 1),
        make_user_message(2, "resent", 2),
        make_user_message(3, "outdated", 3),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(consumer.feed, "append", None)
        run_batch(
            make_user_message(4, "changed", None),
            make_user_message(5, "resent", 2),
            make_user_message(6, "outdated", 9, minute=0),
        )
    with pytest.raises(ReplicaMismatchError, match="changed"):
        replica.verify(consumer.table)
    run_batch()

    inserts = [(0, "INSERT", key) for key in ("changed", "resent", "outdated")]
    feed = consumer.feed.read()
    assert_same_rows(
        feed.select("change_seq", "event_name", "item_key"),
        [*inserts, (1, "MODIFY", "changed")],
    )
    items = open_item_table(spark, f"{tmp_path}/items")
    apply_change_feed(items, feed)
    rebuilt = decode_items(items.read(), "item", USER.full_schema).select(
        *USER.full_schema.names
    )
    assert_same_rows(rebuilt, consumer.table.full_rows())


def test_replication_scans_rows_once_per_step(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    replica = Replica(spark, f"{tmp_path}/replica", USER)
    consumer = CapturingConsumer(
        spark, USER, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/feed"
    )
    for run in range(2):
        topic.replay(
            messages(
                spark,
                *(make_user_message(500 * run + i, f"id{i}", run) for i in range(500)),
            )
        )
        with metered(spark, tmp_path / f"log{run}") as metrics:
            replicate(consumer, topic.subscribe(), f"{tmp_path}/checkpoint", replica)
    # Expected scans: messages, new rows, old rows, change events, and two directories each for the table and replica.
    assert 8 * 500 <= metrics.rows_read < 9 * 500
    with metered(spark, tmp_path / "log") as metrics:
        replica.verify(consumer.table)
    assert metrics.rows_read == 4 * 500 and metrics.shuffled_rows <= 4 * 500


def test_replicas_do_not_miss_changes_after_batches_without_events(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    replica = Replica(spark, f"{tmp_path}/replica", USER)
    consumer = CapturingConsumer(
        spark, USER, f"{tmp_path}/table", f"{tmp_path}/bad", f"{tmp_path}/feed"
    )
    first = make_user_message(1, "a", 1)
    for rows in (
        [],
        [first, first],
        [first, make_user_message(2, None, 2), make_message(3, None)],
        [make_user_message(4, "a", None)],
    ):
        topic.replay(messages(spark, *rows))
        replicate(consumer, topic.subscribe(), f"{tmp_path}/checkpoint", replica)
    late_replica = Replica(spark, f"{tmp_path}/late", USER)
    late_replica.catch_up(consumer.feed.read())
    for target in (replica, late_replica):
        assert_same_rows(
            target.read().select("user_id", "fans", "change_seq"), [("a", None, 2)]
        )


def test_replica_verification_is_null_safe_for_keys_and_fields(spark, tmp_path):
    table = CdcTable(spark, f"{tmp_path}/table", USER)
    replica = Replica(spark, f"{tmp_path}/replica", USER)
    null_key = {"fans": 1}
    key_only = {"user_id": "blank"}
    table.upsert(make_df(spark, [null_key, key_only, key_only], table.read().schema))
    replica.upsert(make_df(spark, [null_key, key_only], replica.read().schema))
    replica.verify(table)
    for mismatched_key, rows in (
        ("None", [{"fans": 2}, key_only]),
        ("blank", [null_key]),
        ("'a'", [null_key, {"user_id": "a"}]),
    ):
        replica.replace(make_df(spark, rows, replica.read().schema))
        with pytest.raises(ReplicaMismatchError, match=mismatched_key):
            replica.verify(table)


def test_net_changes_shuffle_each_event_once(spark, tmp_path):
    v1 = '{"fans": {"N": "1"}}'
    v2 = '{"fans": {"N": "2"}}'
    items = {
        "undone": [v1, v2, v1],
        "changed": [v1, None, v2],
        None: [v1, v2],
        "unreadable": [None, "{"],
    }
    events = [
        (seq, START_TIME, USER.table, "MODIFY", key, item)
        for key in items
        for seq, item in enumerate(items[key])
    ]
    changes = compute_net_changes(
        make_df(spark, [*events, events[0]], CHANGE_SCHEMA), USER, [0, 1]
    ).drop("source_table")
    expected = [(1, key, "INSERT", None) for key in items] + [
        (2, key, "MODIFY", "fans") for key in ("changed", None)
    ]
    with metered(spark, tmp_path / "log") as metrics:
        assert_same_rows(changes, expected)
    assert 0 < metrics.shuffled_rows <= len(events) + 1
