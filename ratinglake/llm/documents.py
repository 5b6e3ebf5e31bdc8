"""Shared helpers for document tables, which require only ``doc_id`` and ``text`` columns.

Operators use only these two columns and key each row by its id and text hash. Results therefore join back to
the correct rows even when ids are null or duplicated, and other input columns cannot collide with
intermediate columns.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from ratinglake.operators.dedup import latest_per_key

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ("doc_id", "text_hash")

_SAMPLE_ID_MARGIN = 100


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text_hash, text)``, replacing null text with an empty string."""
    text = text_or_empty()
    return docs.select(
        col("doc_id").cast("bigint"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def join_results(docs: DataFrame, results: DataFrame, once: bool = False) -> DataFrame:
    """Pack each row of ``docs`` into a ``doc`` struct and left-join ``results``, which must be unique per key.

    If ``once`` is set, rows are deterministically deduplicated by id and text.
    """

    def build_null_safe_key(doc_id: Column, text_hash: Column) -> Column:
        fields = (
            doc_id.isNull().alias("no_id"),
            zeroifnull(doc_id).alias("id"),
            text_hash.alias("hash"),
        )
        return struct(*fields).alias("key")

    join_key = build_null_safe_key(
        col("doc_id").cast("bigint"), xxhash64(text_or_empty())
    )
    keyed_docs = docs.select(join_key, struct("*").alias("doc"))
    if once:
        tiebreaker = to_json(col("doc").withField("text", col("doc.text").isNull()))
        keyed_docs = latest_per_key(
            keyed_docs.withColumn("rest", tiebreaker), ["key"], ["rest"]
        ).drop("rest")
    keyed_results = results.select(build_null_safe_key(*map(col, ROW_KEY)), "*").drop(
        *ROW_KEY
    )
    return keyed_docs.join(keyed_results, "key", "left").drop("key")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join ``docs`` to their ``(doc_id, label)`` rows for a hash-based sample of at most ``max_rows`` ids.

    Null ids and labels are ignored, and an id with multiple labels gets the maximum. The limit allows the labels
    to be broadcast, so no text is shuffled.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    id_hash = xxhash64("doc_id")
    n_ids = valid_labels.agg(approx_count_distinct("doc_id")).first()[0]
    # The ordered limit sends each task's top ``max_rows`` to a single task. Roughly twice that many ids are enough
    # to cover the global top ``max_rows``, so filter out the rest before any shuffle.
    candidates = valid_labels.where(
        (id_hash / 2.0**64 + 0.5) * n_ids <= 2 * max_rows + _SAMPLE_ID_MARGIN
    )
    sample = (
        candidates.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return docs.drop("label").join(broadcast(sample), "doc_id")
