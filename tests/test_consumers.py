"""Tests for topic publishing and Kafka configuration and row conversion. Malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest

from ratinglake.entities import BUSINESS
from ratinglake.functions.times import utc
from ratinglake.plans.publish import publish_to_lake
from ratinglake.sources.dataset import LINE_SCHEMAS
from ratinglake.sources.lake import Lake
from ratinglake.sources.tables import Table
from ratinglake.sources.topics import (
    ENVELOPE,
    from_kafka_rows,
    open_topic,
    to_kafka_rows,
)
from tests.builders import START_TIME, make_df, make_message, messages
from tests.comparing import assert_same_rows


def make_user_message(
    offset: int,
    user_id: str | None,
    fans: int | None,
    batch_id: int | None = 0,
    **envelope,
) -> dict:
    return make_message(
        offset, {"user_id": user_id, "fans": fans}, batch_id, **envelope
    )


def test_publishes_all_valid_records_with_increasing_offsets(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    header = "business_id,name"
    lines = ["1,a", "2,b", "3,c,d", ""]
    lines_df = make_df(
        spark,
        [(n, "f.csv", header, line) for n, line in enumerate(lines)],
        LINE_SCHEMAS["csv"],
    )
    publish_to_lake(lines_df, BUSINESS, lake)
    assert_same_rows(
        Table(spark, lake.quarantine("business_lines")).read(), [("f.csv", 2, "3,c,d")]
    )
    published = (
        publish_to_lake(lines_df, BUSINESS, lake)
        .read()
        .orderBy("topic_offset")
        .collect()
    )
    assert [
        (row.topic_offset, row.batch_id, json.loads(row.payload)["name"])
        for row in published
    ] == [
        (0, 0, "a"),
        (1, 0, "b"),
        (2, 1, "a"),
        (3, 1, "b"),
    ]


def test_kafka_uri_parsing_and_row_conversion(spark):
    topic = open_topic(
        spark, "kafka://one:9092,two:9092/users", {"failOnDataLoss": "false"}
    )
    expected_settings = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "failOnDataLoss": "false",
    }
    assert (topic.name, topic.settings(failOnDataLoss="true")) == (
        "users",
        expected_settings,
    )

    outgoing_df = make_df(
        spark,
        [("k", b"2", 2), ("k", b"1", 1)],
        "key string, payload binary, sequence bigint",
    )
    kafka_rows = [row.asDict() for row in to_kafka_rows(outgoing_df).collect()]
    assert kafka_rows == [{"key": "k", "value": b"1"}, {"key": "k", "value": b"2"}]

    incoming_df = make_df(
        spark,
        [(b"1", 0, 7, START_TIME)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert from_kafka_rows(incoming_df).schema == ENVELOPE
