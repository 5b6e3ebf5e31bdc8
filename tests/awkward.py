"""Generate a small synthetic dataset covering the edge cases the input tables allow.

Keys are low-cardinality and skewed, arrival times don't follow ``seq``, and every field type has edge-case values.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from ratinglake.entities import BUSINESS, ENTITIES, REVIEW, Entity
from ratinglake.functions.times import utc
from ratinglake.sources.dataset import (
    CHANGE_SCHEMA,
    ENTRY_SCHEMA,
    LINE_SCHEMAS,
    REPAIR_SCHEMA,
    STATE_SCHEMA,
    VERDICT_SCHEMA,
    record_schema,
)
from ratinglake.sources.topics import ENVELOPE
from tests.builders import make_arrow_table

NAN = float("nan")
BUSINESS_IDS = [None, "", " b1", "B1", "é", *["hot"] * 8, *(f"b{n}" for n in range(14))]
USER_IDS = [None, "", "None", "U1", *["hub"] * 8, *(f"u{n}" for n in range(14))]
MALFORMED_DATES = [
    None,
    "",
    "NaT",
    "2023-02-30 10:00:00",
    "2023-03-04",
    "2023-03-04T05:06:07",
    " 2023-03-04 05:06:07",
]
MALFORMED_DATES += [
    "2023-3-4 05:06:07",
    "2023-03-04 24:00:00",
    "2023-03-04 05:06:07\n",
    "1969-12-31 23:59:59",
]
DAYS = [
    "2021-05-05",
    "2022-12-31",
    "2023-01-01",
    "2023-03-31",
    "2023-08-01",
    "2023-12-01",
    "2023-12-30",
    "2023-12-31",
]
SNAPSHOT_LABELS = [
    "2024-01-01-02-00-00",
    "2024-01-01-15-00-00",
    "2024-01-03-12-00-00",
    "2024-01-06-00-00-00",
]
SNAPSHOT_LABELS += ["2024-02-30-00-00-00", "2024-01-02", "", "latest/1=1"]
BAD_JSON = [
    "",
    " ",
    "42",
    "[]",
    "null",
    "oops",
    '{"a": 1',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
    '[{"a": 1}]',
]

VALUES_BY_COLUMN = {
    "business_id": BUSINESS_IDS,
    "user_id": USER_IDS,
    "name": [
        None,
        "",
        "  ",
        "NA",
        "NaN",
        "Café",
        " CAFÉ ",
        "Cafe",
        'Jo "J", Inc\\',
        "a\nb\r\nc\r",
        "😀",
        "#1",
        '""',
    ],
    "city": [None, "Ash", "Ash", "Ash", "ash", " Ash", "Birch"],
    "state": [None, "", "PA", "PA", "PA", "pa", "XMS"],
    "latitude": [
        None,
        NAN,
        4012.5,
        90.0,
        -0.00000004,
        40.0,
        40.0,
        40.0,
        40.001,
        40.00400005,
        40.12345675,
    ],
    "longitude": [None, NAN, 180.0, -180.0, -179.999, -179.999, 179.9995, 0.0, -0.0],
    "stars": [None, NAN, 0.0, 45.0, 5.04, 9.95, 1.0, 2.25, 3.5, 5.0],
    "average_stars": [None, NAN, 9.995, -1.005, 3.915, 1.0, 4.2],
    "is_open": [None, 0, 1, 1, 1, 1, 2],
    "categories": [
        None,
        "",
        "A",
        "A, B",
        "B, A",
        "A, A, C",
        "A,B",
        "C, ",
        ", B, C",
        "a, A, B, C",
    ],
}
COUNTS = [None, -1, 0, 0, 1, 2, 7, 2**31 - 1]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def moment(self):
        return utc(self.pick(DAYS)) + timedelta(
            minutes=self.pick([0, 0, 30, 60, 61, 120, 1440, 2880])
        )

    def record(self, entity: Entity) -> dict:
        record = {
            name: self.pick(VALUES_BY_COLUMN.get(name, COUNTS))
            for name in entity.fields
        }
        if entity == REVIEW:
            use_malformed_date = self.random.random() < 0.15
            record["review_id"] = self.pick(
                [
                    None,
                    "",
                    " ",
                    "often",
                    "often",
                    *[f"r{self.random.randrange(400)}"] * 20,
                ]
            )
            record["stars"] = self.pick([None, 0, 10, 1, 1, 1, 2, 2, 3, 4, 5, 5])
            record["date"] = (
                self.pick(MALFORMED_DATES)
                if use_malformed_date
                else f"{self.moment():%Y-%m-%d %H:%M:%S}"
            )
            record["business_id"] = self.pick([*BUSINESS_IDS, "nowhere"])
            record["user_id"] = self.pick([*USER_IDS, "nobody"])
        elif entity != BUSINESS:
            friend_ids = self.random.choices(
                [*USER_IDS[1:], "nobody"], k=self.random.randrange(7)
            )
            record["friends"] = self.pick(
                [None, "None", *[self.pick([",", ", "]).join(friend_ids)] * 6]
            )
        return record

    def records(self, entity: Entity, count: int) -> list[dict]:
        rows = []
        for _ in range(count):
            rows.append(
                self.pick(rows[-3:])
                if rows and self.random.random() < 0.25
                else self.record(entity)
            )
        jitter = [
            timedelta(0),
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(microseconds=-1),
        ]
        return [
            {
                "seq": 3 * seq - 50,
                "arrived_at": self.moment() + self.pick(jitter),
                **record,
            }
            for seq, record in enumerate(rows)
        ]

    def json_text(self, entity: Entity) -> str | None:
        if self.random.random() < 0.12:
            return self.pick([None, "{}", *BAD_JSON])
        record = self.record(entity)
        name = self.pick(entity.fields)
        edge_case_value = self.pick([5.0, 4.5, 3e9, "7", True, [1], {"a": 1}, NAN])
        record[self.pick([name, name, name.title(), "extra"])] = edge_case_value
        fields = self.random.sample(
            list(record.items()), len(record) - self.pick([0, 0, 1])
        )
        return json.dumps(dict(fields), ensure_ascii=self.pick([True, False]))

    def messages(self, entity: Entity, count: int) -> list[dict]:
        rows = []
        for index in self.random.sample(range(count + count // 8), count):
            text = self.json_text(entity)
            payload = (
                None
                if text is None
                else self.pick([*[text.encode()] * 30, b'{"user_id": "\xff"}'])
            )
            rows.append(
                {
                    "topic_offset": 2**16 - 20 + index // 2,
                    "topic_partition": index % 2,
                    "sent_at": utc("2024-01-05")
                    + timedelta(hours=self.pick([0, 0.5, 24, 71.9, 72, 100])),
                    "batch_id": index // 3,
                    "payload": payload,
                }
            )
        return rows + self.random.choices(rows, k=count // 5)

    def lines(self, entity: Entity, count: int) -> list[dict]:
        rows = []
        for line_id in range(count):
            file_number = line_id % 2
            header = [
                entity.fields,
                ["extra", *reversed(entity.fields[:2] + entity.fields[3:])],
            ][file_number]
            line = (
                self.json_text(entity)
                if entity == REVIEW
                else self.csv_text(entity, header)
            )
            source_location = {
                "line_id": 2 * line_id - 9,
                "file_name": f"f{file_number}",
            }
            rows.append({**source_location, "header": ",".join(header), "line": line})
        return rows

    def csv_text(self, entity: Entity, header: list[str]) -> str | None:
        record = self.record(entity) | {
            "review_count": self.pick(
                [" 12.0 ", "4.5", "1e2", "many", "3000000000", "1d"]
            )
        }
        values = [record.get(name) for name in header]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.pick([*[values] * 8, values[:3], [*values, ""]])
        )
        line = buffer.getvalue().removesuffix("\r\n")
        return self.pick([*[line] * 20, None, "", " ", '"open,1', '"a"b,1', 'a"b,1'])

    def item(self, entity: Entity) -> str:
        def to_attribute_value(value) -> dict:
            if value is None:
                return {"NULL": True}
            if isinstance(value, float):
                return {"S": str(Decimal(value))}
            return (
                {"N": self.pick([str(value), f"{value}.0", "0.5"])}
                if isinstance(value, int)
                else {"S": value}
            )

        return json.dumps(
            {
                name: to_attribute_value(value)
                for name, value in self.record(entity).items()
            }
        )

    def entries(self, entity: Entity) -> list[dict]:
        rows, items = [], {}
        for label in sorted(SNAPSHOT_LABELS):
            for key in self.random.sample(["", " ", "k1", "k2", "K1", "often", "é"], 5):
                if key in items and self.random.random() < 0.5:
                    non_null_attrs = {
                        name: value
                        for name, value in json.loads(items[key]).items()
                        if "NULL" not in value
                    }
                    items[key] = json.dumps(
                        non_null_attrs, sort_keys=True, separators=(",", ":")
                    )
                else:
                    items[key] = self.item(entity)
                item = self.pick(
                    [
                        *[items[key]] * 8,
                        '{"stars": 4, "name": {"B": "x"}}',
                        self.pick(BAD_JSON),
                    ]
                )
                rows.append(
                    {
                        "item_key": key,
                        "source_table": entity.table,
                        "snapshot_label": label,
                        "item": item,
                    }
                )
        return rows

    def changes(self, count: int) -> list[dict]:
        rows = [
            {
                "change_seq": seq,
                "changed_at": utc("2024-01-05") + timedelta(hours=seq),
                "source_table": self.pick(
                    [*(entity.table for entity in ENTITIES), "new_table"]
                ),
                "event_name": self.pick(
                    ["INSERT", "MODIFY", "REMOVE", "remove", "TRUNCATE"]
                ),
                "item_key": self.pick(["", "k1", "k2", "k9"]),
                "new_item": self.pick([None, self.item(BUSINESS), self.item(BUSINESS)]),
            }
            for seq in range(-3, count)
        ]
        return rows + rows[::4]

    def repairs(
        self, entity: Entity, messages: list[dict], first_seq: int
    ) -> list[dict]:
        payloads = [message["payload"] for message in messages]
        rows = [
            {
                **self.pick([*messages, {"topic_partition": 99, "topic_offset": 0}]),
                "repair_seq": seq,
                "repaired_at": utc("2024-01-15"),
                "topic": entity.topic,
                "payload": self.pick(payloads),
            }
            for seq in range(first_seq, first_seq + len(messages))
        ]
        return rows + rows[::4]


def write_edge_case_dataset(
    output_dir: Path, empty: bool = False, seed: int = 11
) -> str:
    """Write each table as a directory of three Parquet files with shuffled rows, or no rows if ``empty`` is set."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "snapshot_entries": (
            [row for entity in ENTITIES for row in generator.entries(entity)],
            ENTRY_SCHEMA,
        ),
        "table_changes": (generator.changes(40), CHANGE_SCHEMA),
        "state_names": ([("PA", "Pennsylvania"), ("AB", "Alberta")], STATE_SCHEMA),
    }
    for entity in ENTITIES:
        tables[f"{entity.name}_records"] = generator.records(
            entity, 700 if entity == REVIEW else 90
        ), record_schema(entity)
        tables[f"{entity.name}_messages"] = generator.messages(entity, 150), ENVELOPE
        tables[f"{entity.name}_{entity.file_format}"] = (
            generator.lines(entity, 150),
            LINE_SCHEMAS[entity.file_format],
        )
    repairs = []
    for entity in ENTITIES:
        repairs += generator.repairs(
            entity, tables[f"{entity.name}_messages"][0], len(repairs) - 20
        )
    held_reviews = generator.records(REVIEW, 200)
    verdicts = [
        (
            seq,
            review["arrived_at"],
            review.get("user_id"),
            generator.pick(["fake", "genuine", "undecided", None]),
        )
        for seq, review in enumerate(held_reviews)
    ]
    tables |= {
        "message_repairs": (repairs, REPAIR_SCHEMA),
        "held_reviews": (held_reviews, record_schema(REVIEW)),
        "account_verdicts": (verdicts, VERDICT_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        generator.random.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = make_arrow_table([] if empty else rows[part::3], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
