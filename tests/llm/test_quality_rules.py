from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratinglake.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
    compute_rule_ablations,
    apply_policy,
    evaluate_rules,
    rule_mask,
)
from ratinglake.llm.queries import quality_verdicts, read_table
from ratinglake.scratch import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

BASE_MEASUREMENTS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VALID_TEXT = generate_text(0, 80) + "."
# For each rule, a synthetic text that violates it.
INVALID_TEXT_BY_RULE = {
    "few_words": generate_text(1, 49) + ".",
    "repeated_words": " ".join([generate_text(2, 20)] * 3) + ".",
    "many_symbols": generate_text(3, 60).replace(" ", "# ") + ".",
    "repeated_lines": "\n".join(
        [generate_text(4, 60) + ".", *["unconscionably-longwinded-disclaimer."] * 5]
    ),
    "odd_word_length": " ".join(word * 5 for word in generate_text(5, 60).split())
    + ".",
    "few_letters": " ".join(map(str, range(100, 130))) + " " + VALID_TEXT,
    "bullet_lines": "\n".join(f" • {generate_text(seed, 10)}." for seed in range(6)),
    "ellipsis_lines": "\n".join(f"{generate_text(seed, 10)}... " for seed in range(6)),
    "unfinished_lines": generate_text(6, 80),
    "many_words": generate_text(7, 100_001) + ".",
}


def brute_force_quality_metrics(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        evaluate_rules(
            make_documents_df(
                spark, [*INVALID_TEXT_BY_RULE.values(), VALID_TEXT, "## ## ## ##"]
            )
        )
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    alphabet = [
        "a",
        "A",
        "b",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=length)) for length in range(400)),
        "a " * 200_000,
    ]
    metrics_df = evaluate_rules(make_documents_df(spark, texts)).select(
        *BASE_MEASUREMENTS
    )
    assert_same_rows(
        metrics_df, [brute_force_quality_metrics(*row) for row in enumerate(texts)]
    )


def test_sample_metrics_are_exact_and_verdicts_match_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    docs_df = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    assert_same_rows(
        verdicts_df.select(*BASE_MEASUREMENTS),
        [brute_force_quality_metrics(*row) for row in docs_df.collect()],
    )
    labelled_df = verdicts_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).where("NOT base_failed")
    assert (
        labelled_df.where("kept <> (quality = 1)").count() <= 0.01 * labelled_df.count()
    )


def test_each_rule_sets_its_own_bit(ledger):
    failure_bits = dict(ledger.select("doc_id", "failure_bits").collect())
    assert [
        failure_bits[doc_id] for doc_id in range(len(INVALID_TEXT_BY_RULE) + 1)
    ] == [*(rule_mask([name]) for name in RULES), 0]


def test_policies_require_only_failure_bits(ledger):
    for policy in (Policy(0, ()), BASE_POLICY, STANDARD_POLICY, STRICT_POLICY):
        rows = (
            apply_policy(ledger.select("doc_id", "failure_bits"), policy)
            .orderBy("doc_id")
            .take(len(INVALID_TEXT_BY_RULE))
        )
        assert [row.failed_rules for row in rows] == [
            [name] * (name in policy.rules) for name in INVALID_TEXT_BY_RULE
        ]
        assert [row.kept for row in rows] == [
            name not in policy.rules for name in INVALID_TEXT_BY_RULE
        ]


def test_ablations_match_policy_with_rule_toggled(ledger):
    for row in compute_rule_ablations(ledger).collect():
        toggled_policy = Policy(0, tuple(set(STANDARD_POLICY.rules) ^ {row.rule}))
        word_counts = [
            doc.n_words
            for doc in apply_policy(ledger, toggled_policy).where("kept").collect()
        ]
        assert (row.documents_if_switched, row.words_if_switched) == (
            len(word_counts),
            sum(word_counts),
        )
        assert row.implied_bits == rule_mask([row.rule])


def test_handles_edge_case_rows(spark):
    docs_df = add_conflicting_columns(
        make_df(
            spark,
            [
                (None, VALID_TEXT),
                (1, VALID_TEXT),
                (1, VALID_TEXT),
                (2, None),
                (3, " \n"),
            ],
            DOCUMENT_SCHEMA,
        )
    )
    expected = [(None, 0), (1, 0), (1, 0), (2, 1), (3, 1)]
    assert_same_rows(evaluate_rules(docs_df).select("doc_id", "failure_bits"), expected)
    empty_df = evaluate_rules(docs_df.limit(0))
    assert apply_policy(empty_df).isEmpty()
    assert {
        (row.failing, row.implied_bits)
        for row in compute_rule_ablations(empty_df).collect()
    } == {(0, None)}
