"""Heuristic quality rules, evaluated into a failure bitmask using only DataFrame functions.

Scanning the text is the expensive step, so it happens once, without a shuffle: every rule is evaluated and its
bit is stored alongside the metrics. Policies and ablations are then bitwise operations on that small table.

Edge cases: null or empty text has no words and fails only ``few_words``. Rows are evaluated independently, so
null and duplicate ids pass through unchanged. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_and,
    btrim,
    col,
    concat_ws,
    count,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ratinglake.llm.documents import WHITE_SPACE, text_or_empty, extract_words

# Failure condition for each rule. A rule's position is its bit in stored results, so add new rules at the end.
# Most thresholds come from Rae et al., "Scaling language models" (2021), appendix A.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * n_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "many_words": "n_words > 100000",
}

_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 31) - 1
_SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?!\p{L})"
_BULLETS = ["-", "*", "•", "‣", "◦", "▪"]
_SENTENCE_ENDS = [".", "!", "?", '"', "'", "”", "»", "。", "！", "？"]


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bits = {name: 1 << position for position, name in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. A version must not be redefined once it has been used."""

    version: int
    rules: tuple[str, ...]

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(rule_mask(self.rules))


BASE_POLICY = Policy(1, ("few_words", "repeated_words"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        *(
            "many_symbols",
            "repeated_lines",
            "odd_word_length",
            "few_letters",
            "bullet_lines",
            "ellipsis_lines",
        ),
    ),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "unfinished_lines", "many_words"))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics and ``failure_bits`` for each row. Persist the result before applying policies."""
    bits = [
        when(F.expr(expr), rule_mask([name])).otherwise(0).cast("bigint")
        for name, expr in RULES.items()
    ]
    return _compute_metrics(docs).withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version``, ``failed_rules`` (names of the policy's rules that failed) and the ``kept`` flag."""
    failed_rules = [
        when(_has_bit(col("failure_bits"), name), name) for name in policy.rules
    ]
    return rule_results.withColumns(
        {
            "policy_version": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
            "kept": policy.failures() == 0,
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Report each rule's failures, and how much data would be kept if only that rule were toggled in the policy.

    Returns ``rule``, ``in_policy``, ``failing`` (the number of documents that fail it), ``implied_bits`` (the rules
    that all of those documents fail; null if there are none), ``documents_if_switched`` and ``words_if_switched``.
    """
    mask_counts = rule_results.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = col("failure_bits")

    def sum_if(column: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(column))))

    def summarize_rule(name: str) -> Column:
        passes = bits.bitwiseAND(rule_mask(policy.rules) ^ rule_mask([name])) == 0
        return struct(
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("in_policy"),
            sum_if("documents", _has_bit(bits, name)).alias("failing"),
            bit_and(when(_has_bit(bits, name), bits)).alias("implied_bits"),
            sum_if("documents", passes).alias("documents_if_switched"),
            sum_if("words", passes).alias("words_if_switched"),
        )

    return mask_counts.agg(array(*map(summarize_rule, RULES)).alias("rules")).select(
        inline("rules")
    )


def _has_bit(bits: Column, rule: str) -> Column:
    return bits.bitwiseAND(rule_mask([rule])) != 0


def _compute_metrics(docs: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")

    def trim(line: Column) -> Column:
        return btrim(line, lit(WHITE_SPACE))

    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_lines(condition: Callable[[Column], Column]) -> Column:
        return size(F.filter("trimmed_lines", condition))

    metrics = {
        "n_chars": length(text),
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_letterless_words": regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size("different_lines"),
        "dup_line_chars": count_chars(lines) - count_chars(col("different_lines")),
        "n_bullet_lines": count_lines(
            lambda line: substring(line, 1, 1).isin(_BULLETS)
        ),
        "n_ellipsis_lines": count_lines(
            lambda line: line.endswith("...") | line.endswith("…")
        ),
        "n_finished_lines": count_lines(
            lambda line: substring(line, -1, 1).isin(_SENTENCE_ENDS)
        ),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns(
            {
                "words": extract_words(text),
                "lines": F.filter(split(text, "\n"), lambda x: trim(x) != ""),
            }
        )
        .withColumns(
            {
                "different_lines": array_distinct(lines),
                "trimmed_lines": transform(lines, trim),
            }
        )
        .select(
            "doc_id",
            *(value.cast("bigint").alias(name) for name, value in metrics.items()),
        )
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Integers are cheap to sort, so each trigram is first packed into one: a hash prefix in the high bits and its
    position in the low bits. Only trigrams with matching hash prefixes are then compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] for i in range(_WINDOW_WORDS)]

    def pack(start: Column) -> Column:
        return xxhash64(*get_ngram(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _find_duplicate_items(
        transform(starts, pack), lambda packed: packed.bitwiseAND(~_POSITION_MASK)
    )
    duplicates = _find_duplicate_items(
        transform(candidates, unpack), lambda ngram: ngram["words"]
    )
    positions = transform(
        duplicates,
        lambda ngram: array(*(ngram["start"] + i for i in range(_WINDOW_WORDS))),
    )
    return when(
        size(words) > _WINDOW_WORDS, size(array_distinct(flatten(positions)))
    ).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Sorting the items must also sort their keys."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    # Bind the sorted array to a lambda argument so that it is evaluated once rather than per item.
    return transform(array(sort_array(items)), filter_adjacent_duplicates)[0]
