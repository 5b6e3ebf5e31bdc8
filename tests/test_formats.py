"""Tests for encoding and decoding JSON messages, CSV files and typed items. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
import math
import random

import pytest
from pyspark.sql.types import StructType

from ratinglake.entities import BUSINESS, REVIEW
from ratinglake.operators.csv_records import decode_csv
from ratinglake.operators.json_records import decode_records, encode_record
from ratinglake.operators.typed_json import decode_items, encode_item
from ratinglake.quality.topics import summarize_field_usage, extract_message_fields
from ratinglake.sources.bulk_csv import read_csv, write_csv
from ratinglake.sources.files import parse_lines, scan_lines
from tests.builders import make_df, make_message, messages
from tests.comparing import assert_same_rows

SCHEMA = "id int, text string, number double"


def generate_texts(count: int) -> list[str]:
    tokens = [*"a ,\"'\\\n\r\t#é😀 ", '""', "\r\n", "null", "NaN", "\\N"]
    rng = random.Random(5)
    return [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(count)),
    ]


@pytest.fixture(scope="module")
def hard_rows(spark):
    texts = [None, "", "x" * 200_000, "a\x00b", *generate_texts(600)]
    return make_df(
        spark,
        [(n, text, [None, 1e-7, -2.5][n % 3]) for n, text in enumerate(texts)],
        SCHEMA,
    )


def decode(spark, payloads: list[bytes | None], **options) -> list[tuple]:
    df = make_df(spark, enumerate(payloads), "n int, payload binary")
    decoded_df = decode_records(df, "payload", StructType.fromDDL(SCHEMA), **options)
    return [
        tuple(row)
        for row in decoded_df.orderBy("n")
        .select("is_object", "id", "text", "number")
        .collect()
    ]


def test_json_records_round_trip(hard_rows):
    payloads_df = hard_rows.select(encode_record(hard_rows.columns).alias("payload"))
    assert_same_rows(
        decode_records(payloads_df, "payload", hard_rows.schema).select(
            *hard_rows.columns
        ),
        hard_rows,
    )


def test_typed_items_round_trip(hard_rows):
    items_df = hard_rows.select(encode_item(hard_rows.schema).alias("item"))
    assert_same_rows(
        decode_items(items_df, "item", hard_rows.schema).select(*hard_rows.columns),
        hard_rows,
    )


@pytest.mark.parametrize(
    "columns", [("text", "id", "number"), ("id", "number", "text")]
)
def test_bulk_csv_round_trip(spark, hard_rows, tmp_path, columns):
    df = hard_rows.select(*columns)
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df)


def test_bulk_csv_resolves_columns_by_position(spark, tmp_path):
    (tmp_path / "load.csv").write_text("number,id,text\n1,a,2.5\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)), [(1, "a", 2.5)]
    )


def test_items_are_tagged_by_type(spark):
    df = make_df(spark, [(3, None, 4.5)], SCHEMA)
    item = json.loads(df.select(encode_item(df.schema)).first()[0])
    assert item == {"id": {"N": "3"}, "text": {"NULL": True}, "number": {"S": "4.5"}}


def test_type_mismatch_nulls_only_affected_fields(spark):
    cases = {
        b'{"id": 5.0, "text": 42, "number": "1.5", "other": {}}': (True, 5, None, None),
        b'{"id": 4.5, "text": NaN, "number": NaN}': (True, None, None, None),
        b'{"id": 3000000000, "text": "NaN", "number": 2}': (True, None, "NaN", 2.0),
        b'{"id": [1], "Text": "a", "number": true}': (True, None, None, None),
        b'{"id": "", "text": {"a": 1, "a": 2}, "number": "Infinity"}': (
            True,
            None,
            None,
            None,
        ),
        b'{"id": {"number": 9}, "number": 1}': (True, None, None, 1.0),
        b' {"text": "first", "text": "last"}\n': (True, None, "last", None),
    }
    assert decode(spark, list(cases)) == list(cases.values())


def test_payload_must_be_single_valid_json_object(spark):
    payloads = [
        None,
        b"",
        b"null",
        b"[]",
        b'[{"id": 1}]',
        b'{"id": 1',
        b'{"id": 1,}',
        b'{"id": 1} x',
        b"{'id': 1}",
    ]
    payloads += [
        b'{"id": 1},{"id": 2}',
        b'{"id": 1},{"_seal": 0}]}',
        b'{"text": "\xff"}',
        b'{"text": "a\t}',
    ]
    assert decode(spark, payloads) == [(False, None, None, None)] * len(payloads)


def test_large_and_deeply_nested_values_do_not_affect_other_fields(spark):
    long_text = "f" * 21_000_000
    nested_json = '[{"]": ' * 50_000 + "1" + "}]" * 50_000
    cases = {
        f'{{"id": 1, "text": "{long_text}"}}': (True, 1, long_text, None),
        f'{{"id": {"7" * 1200}, "text": "a"}}': (True, None, "a", None),
        f'{{"id": 1, "text": {nested_json}, "other": {nested_json}}}': (
            True,
            1,
            None,
            None,
        ),
        f'{{"id": 1, "other": {nested_json.replace("1", "oops")}}}': (
            False,
            None,
            None,
            None,
        ),
    }
    assert decode(spark, [payload.encode() for payload in cases]) == list(
        cases.values()
    )


def test_nan_is_only_accepted_nonstandard_json_literal(spark):
    payloads = [
        b'{"number": -INF}',
        b'{"other": [Infinity]}',
        b'{"text": "\\"INF", "number": NaN}',
    ]
    assert [row[0] for row in decode(spark, payloads)] == [False, False, True]


def test_integer_fields_reject_fractions_beyond_double_precision(spark):
    cases = dict.fromkeys(
        [
            "2.99999999999999999999",
            "3.00000000000000000001",
            "1e-400",
            "29999999999999999e-16",
        ]
    )
    cases |= {"3.00000000000000000000": 3, "0e-400": 0, "-21474836.48E2": -(2**31)}
    assert [
        row[1]
        for row in decode(spark, [f'{{"id": {text}}}'.encode() for text in cases])
    ] == list(cases.values())
    encoded_rows = [(text, "id", json.dumps({"id": {"N": text}})) for text in cases]
    df = make_df(spark, encoded_rows, "n string, h string, item string")
    schema = StructType.fromDDL("id int")
    for decoded_df in (
        decode_items(df, "item", schema),
        decode_csv(df, "n", "h", schema),
    ):
        assert_same_rows(decoded_df.select("n", "id"), cases.items())


def test_drift_report_includes_messages_with_duplicate_nested_keys(spark):
    fields_df = extract_message_fields(
        messages(spark, make_message(0, b'{"review_id": "c", "x": {"k": 1, "k": 2}}')),
        REVIEW,
    )
    usage_df = summarize_field_usage(fields_df).select(
        "field_name", "json_kind", "share"
    )
    assert_same_rows(usage_df, [("review_id", "string", 1.0), ("x", "object", 1.0)])


def test_decode_options_match_standard_json_parser(spark):
    payloads = [b'{"id": 5.0, "text": NaN, "number": NaN}', b'{"id": 5}']
    (_, float_id, text, number), (_, int_id, _, _) = decode(
        spark, payloads, strict_ints=True, nan_as_null=False
    )
    assert (float_id, int_id, text) == (None, 5, '"NaN"') and math.isnan(number)


def test_csv_columns_are_resolved_by_header_name(spark):
    long_field = 'a"' * 100_000
    cases = {
        ('"text",extra,id', '"Joe ""J"", Inc",x, 7 '): (True, 7, 'Joe "J", Inc', None),
        ("id,text,number", "1, NA\\"): (True, 1, " NA\\", None),
        ("id,text", '1,""'): (True, 1, None, None),
        ("text", '"' + long_field.replace('"', '""') + '"'): (
            True,
            None,
            long_field,
            None,
        ),
        ("id,text", "1,a,"): (False, None, None, None),
        ("id,text", '1,"a'): (False, None, None, None),
    }
    df = make_df(spark, list(cases), "header string, line string")
    decoded_df = decode_csv(df, "line", "header", StructType.fromDDL(SCHEMA))
    assert_same_rows(decoded_df.drop("header", "line"), cases.values())


def test_csv_file_splits_preserve_quoted_fields(spark, tmp_path, at_both_sizes):
    names = generate_texts(300)
    layouts = [(["business_id", "name"], "\r\n"), (["name", "x", "business_id"], "\n")]
    for file_index, (header, line_ending) in enumerate(layouts):
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.DictWriter(
                file, header, lineterminator=line_ending, quoting=csv.QUOTE_ALL
            )
            writer.writeheader()
            writer.writerows(
                {"business_id": f"{file_index}-{n}", "name": name}
                for n, name in enumerate(names)
            )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        parsed_df = parse_lines(scan_lines(spark, str(tmp_path), BUSINESS), BUSINESS)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ordered_rows = [
        tuple(row)
        for row in parsed_df.orderBy("line_id").select("business_id", "name").collect()
    ]
    assert ordered_rows == [
        (f"{file_index}-{n}", name)
        for file_index in (0, 1)
        for n, name in enumerate(names)
    ]


def test_unclosed_quote_does_not_affect_later_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'business_id,name\nb1,"stray\nb2,NA\n\nb3,"a"b\nb4,"last\none"'
    )
    parsed_df = parse_lines(
        scan_lines(spark, str(tmp_path), BUSINESS), BUSINESS, null_values=["NA"]
    )
    assert [
        tuple(row)
        for row in parsed_df.orderBy("line_id")
        .select("status", "business_id", "name")
        .collect()
    ] == [
        ("malformed", None, None),
        ("parsed", "b2", None),
        ("blank", None, None),
        ("malformed", None, None),
        ("parsed", "b4", "last\none"),
    ]


def test_long_multiline_field_is_parsed_as_one_record(spark, tmp_path):
    multiline_field = "\n".join(f"inner{n},x" for n in range(10_001))
    (tmp_path / "a.csv").write_text(
        f'business_id,name\nb1,"{multiline_field}"\nb2,"stray\nb3,"quoted"\nb4,stray"\n'
    )
    parsed_df = parse_lines(
        scan_lines(spark, str(tmp_path), BUSINESS), BUSINESS
    ).select("business_id", "name")
    assert_same_rows(
        parsed_df,
        [("b1", multiline_field), (None, None), ("b3", "quoted"), (None, None)],
    )


def test_reads_gzipped_json_lines(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(b'{"review_id": "r1", "stars": 5.0}\r\noops\n')
    )
    parsed_df = parse_lines(scan_lines(spark, str(tmp_path), REVIEW), REVIEW)
    assert_same_rows(
        parsed_df.select("status", "review_id", "stars"),
        [("parsed", "r1", 5), ("malformed", None, None)],
    )
