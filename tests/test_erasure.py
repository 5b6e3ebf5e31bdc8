"""Tests for erasing deleted users from snapshots and the change feed. All users and items are synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from ratinglake.cli import main
from ratinglake.plans.erasure import Erasure
from ratinglake.sources.dataset import CHANGE_SCHEMA, ENTRY_SCHEMA
from ratinglake.sources.tables import Table
from tests.builders import START_TIME, make_df
from tests.comparing import assert_same_rows


def make_user_id_item(user_id: object) -> str:
    return json.dumps({"user_id": {"S": user_id}})


RETAINED_ENTRIES = [
    ("back", "user_table", "first", "{}"),
    ("7", "business_table", "first", make_user_id_item("7")),
    ("padded", "review_table", "first", make_user_id_item(" 7")),
    ("numeric", "review_table", "first", make_user_id_item(7)),
    ("cut short", "review_table", "first", make_user_id_item("7")[:-1]),
]
ERASED_ENTRIES = [
    ("7", "user_table", "first", '{"name": {"S": "erased"}}'),
    ("moved", "review_table", "first", make_user_id_item("7")),
    ("moved", "review_table", "no/time", make_user_id_item("back")),
    ("edited", "review_table", "no/time", make_user_id_item("back")),
]
CHANGE_EVENTS = [
    (1, START_TIME, "user_table", "MODIFY", "7", '{"name": {"S": "erased"}}'),
    (2, START_TIME, "user_table", "REMOVE", "7", '{"name": {"S": "erased"}}'),
    (3, START_TIME, "user_table", "TOUCH", "7", "{}"),
    (4, START_TIME, "user_table", "REMOVE", "back", None),
    (5, START_TIME, "user_table", "INSERT", "back", "{}"),
    (6, START_TIME, "review_table", "MODIFY", "edited", make_user_id_item("7")),
]
EXPECTED_REMAINING_ROWS = [
    *(
        ("snapshot", table, key, label, None, None, item)
        for key, table, label, item in RETAINED_ENTRIES
    ),
    ("feed", "user_table", "7", None, 2, "REMOVE", None),
    ("feed", "user_table", "back", None, 4, "REMOVE", None),
    ("feed", "user_table", "back", None, 5, "INSERT", "{}"),
]
EXPECTED_DELETIONS = [
    (0, "snapshot", "user_table", "first", 1, 0),
    (0, "snapshot", "business_table", "first", 0, 0),
    (0, "snapshot", "review_table", "first", 1, 0),
    (0, "snapshot", "review_table", "no/time", 2, 0),
    (0, "feed", None, None, 3, 1),
]


@pytest.fixture
def erasure(spark, tmp_path) -> Erasure:
    erasure = Erasure(
        spark, *(str(tmp_path / name) for name in ("snapshots", "feed", "outcomes"))
    )
    erasure.snapshots.add(
        make_df(spark, RETAINED_ENTRIES + ERASED_ENTRIES, ENTRY_SCHEMA)
    )
    erasure.feed.append(make_df(spark, CHANGE_EVENTS, CHANGE_SCHEMA))
    return erasure


def test_erase_is_idempotent_and_lists_all_directories_with_erased_rows(
    erasure, tmp_path, capsys
):
    command = [
        "erase",
        *(f"--{name}={tmp_path / name}" for name in ("snapshots", "feed", "outcomes")),
    ]

    def list_data_files() -> set:
        return {
            file
            for name in ("snapshots", "feed")
            for file in (tmp_path / name).rglob("*.parquet")
        }

    assert main(command) == 0
    dirs_to_expire = capsys.readouterr().out.splitlines()
    files = list_data_files()
    retained_tables = [
        pq.read_table(file) for file in files if str(file.parent) not in dirs_to_expire
    ]
    assert sum(map(len, retained_tables)) == len(EXPECTED_REMAINING_ROWS)
    assert not any("erased" in str(table.to_pylist()) for table in retained_tables)

    assert main(command) == 0 and list_data_files() == files
    assert_same_rows(erasure.remaining(), EXPECTED_REMAINING_ROWS)
    assert_same_rows(erasure.deletions.read(), EXPECTED_DELETIONS)


def test_interrupted_run_resumes_and_preserves_later_reinsert(
    spark, erasure, monkeypatch
):
    failing_paths = (
        erasure.snapshots.table("review_table", "no/time").path,
        erasure.feed.path,
    )
    replace = Table.replace

    def replace_or_fail(table: Table, *args) -> None:
        if table.path in failing_paths:
            raise OSError("The storage is gone.")
        replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", replace_or_fail)
        erasure.run()
    # The only version linking this review to the deleted user has already been erased.
    assert_same_rows(
        erasure.snapshots.read().where("item_key = 'moved'").select("item"),
        [(make_user_id_item("back"),)],
    )

    erasure.feed.append(
        make_df(
            spark, [(7, START_TIME, "user_table", "INSERT", "7", "{}")], CHANGE_SCHEMA
        )
    )
    erasure.run()
    assert_same_rows(
        erasure.remaining(),
        [
            *EXPECTED_REMAINING_ROWS,
            ("feed", "user_table", "7", None, 7, "INSERT", "{}"),
        ],
    )
    assert_same_rows(erasure.deletions.read(), EXPECTED_DELETIONS)


@pytest.mark.parametrize("wrong", ["snapshots", "feed"])
def test_erase_fails_on_missing_input_path(erasure, tmp_path, wrong):
    paths = {name: tmp_path / name for name in ("snapshots", "feed", "outcomes")} | {
        wrong: tmp_path / "other"
    }
    assert main(["erase", *(f"--{name}={path}" for name, path in paths.items())]) == 1
    assert erasure.feed.read().count() == len(CHANGE_EVENTS)
