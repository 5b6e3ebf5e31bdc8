from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratinglake.llm import line_dedup
from ratinglake.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from ratinglake.llm.queries import shared_line_report
from ratinglake.specs import build_sql_spec
from tests.builders import make_df
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

BOILERPLATE_LINE = "all rights reserved by nobody"


def brute_force_deduplicate_lines(texts: list[str]) -> list[tuple[int, str]]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        return (
            len(normalize(line)) < 20
            or len(doc_ids_by_line[normalize(line)]) < 3
            or doc_id == max(doc_ids_by_line[normalize(line)])
        )

    return [
        (
            doc_id,
            "\n".join(line for line in text.split("\n") if should_keep(line, doc_id)),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_shared_line_report_matches_sql_spec(spark, sample_dir):
    assert_matches_sql(
        shared_line_report(spark, sample_dir),
        build_sql_spec(shared_line_report),
        sample_dir,
    )


def test_random_texts_with_skewed_line_match_brute_force(spark, at_both_sizes):
    rng = random.Random(1)
    line_pool = [
        BOILERPLATE_LINE,
        f" \t{BOILERPLATE_LINE.upper()}\r",
        "É" * 20,
        "é" * 20,
        "😀" * 19,
        "",
        *(generate_text(n, 5) for n in range(3000)),
    ]
    weights = [1500, 500, 20, 20, 20, 20, *[1] * 3000]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.choice([1, 5, 64, 200])))
        for _ in range(120)
    ]
    assert_same_rows(
        drop_duplicate_lines(make_documents_df(spark, texts)),
        brute_force_deduplicate_lines(texts),
    )


def test_skewed_line_is_spread_across_partitions_with_single_range_shuffle(
    spark, capsys
):
    docs_df = spark.range(5000).select(
        col("id").alias("doc_id"), lit(BOILERPLATE_LINE).alias("text")
    )
    occurrences_df = line_dedup._with_first_occurrences(
        line_dedup._extract_line_occurrences(docs_df, 20)
    )
    assert occurrences_df.agg(F.max("documents")).first()[0] < 3000
    occurrences_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange") == 1
        and "rangepartitioning" in plan
        and "Python" not in plan
    )


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    long_text = "\n".join([*["short"] * 100_031, BOILERPLATE_LINE, "end"])
    bitmaps_df = build_keep_bitmaps(
        make_documents_df(spark, [long_text, BOILERPLATE_LINE, BOILERPLATE_LINE])
    )
    assert {row.doc_id: row.keep_bitmap for row in bitmaps_df.collect()} == {
        0: {1562: 2**63 - 1},
        1: {0: -2},
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None), (2, ""), (3, "\n")], [(1, None), (2, ""), (3, "\n")]),
        (
            [(1, BOILERPLATE_LINE), (1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)],
            [(1, BOILERPLATE_LINE), (1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)],
        ),
        (
            [(None, BOILERPLATE_LINE), (1, BOILERPLATE_LINE), (2, BOILERPLATE_LINE)],
            [(None, ""), (1, ""), (2, BOILERPLATE_LINE)],
        ),
        (
            [
                (1, f"a\n{BOILERPLATE_LINE}"),
                (1, f"{BOILERPLATE_LINE}\nb"),
                (2, BOILERPLATE_LINE),
                (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            ],
            [
                (1, "a"),
                (1, "b"),
                (2, ""),
                (3, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
            ],
        ),
    ],
    ids=["empty table", "empty texts", "repeated row", "null id", "repeated id"],
)
def test_handles_edge_case_rows(spark, rows, expected):
    assert_same_rows(
        drop_duplicate_lines(make_df(spark, rows, DOCUMENT_SCHEMA)), expected
    )


def test_preserves_other_columns_and_recomputes_n_chars(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [f"ab\n{BOILERPLATE_LINE}"] * 3).withColumn(
            "n_chars", lit(32).cast("bigint")
        )
    )
    result_df = drop_duplicate_lines(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("n_chars", "lines"),
        [(2, "extra"), (2, "extra"), (32, "extra")],
    )
