"""Tests for web archive processing. All records are synthetic, including the corrupt ones."""

from __future__ import annotations

import gzip
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from ratinglake.llm.revisits import resolve_revisits
from ratinglake.llm.urls import canonical_url
from ratinglake.llm.warc_files import HEADERS_TYPE, read_warc, write_warc
from tests.builders import START_TIME, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import add_conflicting_columns

WARC_RECORD_SCHEMA = (
    "warc_type string, record_id string, warc_date timestamp, target_uri string, profile string, refers_to string, "
    f"truncated string, content_type string, http_status int, http_headers {HEADERS_TYPE}, payload binary, "
    "damaged boolean"
)
URL = "http://example.com/a"
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def response(name: str, minute: int | None, headers=(), **fields) -> dict:
    return {
        "warc_type": "response",
        "record_id": name,
        "warc_date": None if minute is None else START_TIME + timedelta(minutes=minute),
        "target_uri": URL,
        "content_type": "application/http; msgtype=response",
        "http_status": 200,
        "http_headers": [
            dict(zip(("name", "value"), header.split(": "))) for header in headers
        ],
        "payload": name.encode(),
        "damaged": False,
        **fields,
    }


def revisit(name: str, minute: int | None, headers=(), **fields) -> dict:
    defaults = {
        "warc_type": "revisit",
        "profile": f"{REVISIT_PROFILE_PREFIX}/server-not-modified",
        "http_status": 304,
        "payload": b"",
    }
    return response(name, minute, headers, **(defaults | fields))


def make_warc_record(block: bytes, content_length: int | None = None) -> bytes:
    header = "WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: <http://a.example/>\r\nContent-Type: application/http"
    return (
        f"{header}\r\nContent-Length: {content_length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("gzipped", [True, False])
def test_warc_round_trip_preserves_arbitrary_bytes(
    spark, tmp_path, as_if_large, tiny_splits, gzipped
):
    bodies = [
        b"",
        bytes(range(256)),
        b"\r\n\r\n",
        b"WARC/1.",
        make_warc_record(b"inner") * 3000,
        b"ends in WARC/1",
    ]
    rows = [
        response(f"r{i}", i, ["A: 1", "a: x:y"], payload=body)
        for i, body in enumerate(bodies)
    ]
    records_df = make_df(
        spark,
        [*rows, revisit("v", 9, warc_date=START_TIME + timedelta(microseconds=5))],
        WARC_RECORD_SCHEMA,
    )
    write_warc(records_df, str(tmp_path / "crawl"), gzipped)
    loaded_df = read_warc(spark, str(tmp_path / "crawl"))
    assert (
        loaded_df.orderBy("record_id").collect()
        == records_df.orderBy("record_id").collect()
    )


def test_corrupt_records_do_not_affect_adjacent_records(spark, tmp_path):
    valid_record = make_warc_record(b"HTTP/1.0 200 OK\nFolded: one\n  two\n\nbody")
    members = [
        b"junk",
        valid_record,
        make_warc_record(b"too long", 3),
        valid_record,
        make_warc_record(b"too short", 10**9),
        valid_record,
        valid_record[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [row.damaged for row in rows] == [
        True,
        False,
        True,
        False,
        True,
        False,
        True,
    ]
    assert [row.payload for row in rows if row.damaged] == members[::2]
    valid_row = rows[1]
    assert (valid_row.target_uri, valid_row.http_status, valid_row.payload) == (
        "http://a.example/",
        200,
        b"body",
    )
    assert valid_row.http_headers == [("Folded", "one two")]


def test_canonical_urls(spark):
    urls = {
        " HTTP://user@Example.COM.:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://example.com:443/Path/?": "https://example.com/Path/",
        "https://[::1]:80/a?utmost=1": "https://[::1]:80/a?utmost=1",
        "http://a.example/%7euser/%41%2d%2f%c3%a9?%62=%3d&a=%5F": "http://a.example/~user/A-%2F%C3%A9?a=_&b=%3D",
        "http://a.example/100%/%zz/%2541/%4": "http://a.example/100%/%zz/%2541/%4",
        "http://a.example/a/b/c/./../../g?to=/../x": "http://a.example/a/g?to=/../x",
        "http://a.example/../%2e%2E/a//b/..": "http://a.example/a//",
        "http://a.example/.well-known/.../a./.": "http://a.example/.well-known/.../a./",
        "http://a.example/..": "http://a.example/",
        "/relative": None,
        None: None,
    }
    assert_same_rows(
        make_df(spark, zip(urls), "url string").select(
            "url", canonical_url(col("url"))
        ),
        urls.items(),
    )


def test_revisit_resolution_outcomes(spark):
    cases = [
        (
            revisit(
                "same tag", 20, ['etag: "1"'], target_uri="HTTP://EXAMPLE.com:80/a#x"
            ),
            "resolved",
            "tagged",
        ),
        (
            revisit("weak tag", 20, ['ETag: W/"1"', "Last-Modified: other"]),
            "resolved",
            "tagged",
        ),
        (revisit("same time", 20, ["Last-Modified: Monday"]), "resolved", "tagged"),
        (revisit("no headers", 20, http_headers=None), "resolved", "tagged"),
        (
            revisit("plain 304", 20, warc_type="response", profile=None),
            "resolved",
            "tagged",
        ),
        (
            revisit("other tag", 20, ['ETag: "2"', "Last-Modified: Monday"]),
            "mismatch",
            "tagged",
        ),
        (revisit("other time", 20, ["Last-Modified: Friday"]), "mismatch", "tagged"),
        (
            revisit("other record", 20, ['ETag: "1"'], refers_to="bare"),
            "mismatch",
            "tagged",
        ),
        (revisit("same instant", 10, ['ETag: "1"']), "unconfirmed", "bare"),
        (revisit("strong for weak", 40, ['ETag: "3"']), "mismatch", "weak"),
        (revisit("too early", 0), "no_original", None),
        (revisit("elsewhere", 20, target_uri=f"{URL}/b"), "no_original", None),
        (
            revisit(
                "by digest",
                20,
                profile=f"{REVISIT_PROFILE_PREFIX}/identical-payload-digest",
            ),
            "other_profile",
            "tagged",
        ),
        (revisit("no date", None), "unreadable", None),
        (revisit("no url", 20, target_uri=None), "unreadable", None),
    ]
    candidate_originals = [
        response("bare", 1),
        response("a tie", 10),
        response("tagged", 10, ['ETag: "1"', "Last-Modified: Monday"]),
        response("weak", 30, ['ETag: W/"3"']),
        *(
            response("unfit", 15, **overrides)
            for overrides in (
                {"http_status": 206},
                {"truncated": "time"},
                {"damaged": True},
            )
        ),
        response("undated", None),
        response("no payload", 15, payload=None),
        {},
    ]
    records_df = add_conflicting_columns(
        make_df(
            spark,
            2 * [*candidate_originals, *(case[0] for case in cases)],
            WARC_RECORD_SCHEMA,
        )
    )
    expected = [
        (
            record["record_id"],
            outcome,
            original_id,
            original_id.encode() if outcome == "resolved" else None,
        )
        for record, outcome, original_id in cases
    ]
    assert_same_rows(
        resolve_revisits(records_df).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        expected,
    )
    assert resolve_revisits(records_df.limit(0)).isEmpty()


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 9",
        "Content-Encoding: gzip",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: stored",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Age: 1",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Keep-Alive: 5",
    ]
    body = b"long body " * 500_000
    records_df = make_df(
        spark,
        [
            response("r", 0, stored_headers, payload=body),
            revisit("v", 1, revisit_headers),
        ],
        WARC_RECORD_SCHEMA,
    )
    resolved = resolve_revisits(records_df).first()
    assert list(map(": ".join, resolved.http_headers)) == [
        *stored_headers[:2],
        *stored_headers[4:],
        "VARY: c",
        "Age: 1",
    ]
    assert resolved.payload == body


def test_revisits_with_skewed_urls_match_brute_force(spark, at_both_sizes):
    rng = random.Random(7)
    factories = rng.choices([response, revisit], [1, 9], k=600)
    urls = rng.choices("aaaaabcdef", k=600)
    rows = [
        factory(f"{i:03}", rng.randrange(200), target_uri=f"{URL}/{url}")
        for i, (factory, url) in enumerate(zip(factories, urls))
    ]

    def find_original_payload(row: dict) -> bytes | None:
        responses = [
            record
            for record in rows
            if (record["http_status"], record["target_uri"]) == (200, row["target_uri"])
        ]
        dated_payloads = [
            (record["warc_date"], record["payload"]) for record in responses
        ]
        return max(
            (pair for pair in dated_payloads if pair[0] < row["warc_date"]),
            default=(None, None),
        )[1]

    expected = [
        (row["record_id"], find_original_payload(row))
        for row in rows
        if row["http_status"] == 304
    ]
    assert_same_rows(
        resolve_revisits(make_df(spark, rows, WARC_RECORD_SCHEMA)).select(
            "record_id", "payload"
        ),
        expected,
    )
