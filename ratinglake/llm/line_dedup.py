"""Deduplicate lines across documents using only built-in DataFrame functions.

Only line hashes are sorted. They are range-partitioned with a secondary sort by document and position, so a single
pass over each partition sees a line's first occurrence before its duplicates. The result is a small bitmap per
document, which can be stored and applied the next time the texts are read.

Edge cases: null or empty text is treated as one empty line. Rows with the same id count as one document, but lines
are removed from each row separately. Rows with a null id count as one document that sorts last. Other columns are
ignored or passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_get,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    first,
    floor,
    inline,
    lag,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ratinglake.llm.documents import (
    ROW_KEY,
    WHITE_SPACE,
    join_results,
    select_keyed_texts,
    lower_ascii,
    text_or_empty,
)
from ratinglake.scratch import Scratch, materialize
from ratinglake.session import shuffle_partitions

# Lines are identified by a 128-bit hash, so collisions are unlikely even among 10^12 distinct lines.
_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_BITS_PER_WORD = 64
_SAMPLES_PER_PARTITION = 200


def build_keep_bitmaps(
    docs_df: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_bitmap)`` for documents with at least one line to drop.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_chars`` code points
    that occurs in at least ``min_documents`` documents is kept only in the document with the largest id.

    Bit ``i % 64`` of ``keep_bitmap[i // 64]`` is set if line ``i`` is kept. Words with all bits set are omitted.
    """
    scratch = Scratch()
    occurrences_df = scratch.save(_extract_line_occurrences(docs_df, min_chars))
    is_dropped = (col("documents") >= min_documents) & ~col("doc_id").eqNullSafe(
        col("owner")
    )
    is_salted = col("stripe") > 0
    candidates_df = scratch.save(
        _with_first_occurrences(occurrences_df).where(is_dropped | is_salted)
    )
    scratch.release(occurrences_df)

    # Safe to broadcast: fewer than two lines per partition are salted, regardless of corpus size.
    salted_totals_df = (
        candidates_df.where(is_salted & col("is_first"))
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.max("owner").alias("whole_owner"),
            F.sum("documents").alias("whole_documents"),
        )
    )
    resolved_df = candidates_df.join(
        broadcast(salted_totals_df), list(_LINE_HASH_COLUMNS), "left"
    ).withColumns(
        {name: coalesce(f"whole_{name}", name) for name in ("owner", "documents")}
    )
    bitmaps_df = materialize(_as_bitmaps(resolved_df.where(is_dropped)))
    scratch.release(candidates_df)
    return bitmaps_df


def apply_bitmaps(docs_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Return ``(doc, keep_bitmap, n_lines, n_dropped, kept_text)`` per row, with the input row in struct ``doc``."""

    def is_line_kept(_: Column, position: Column) -> Column:
        word = try_element_at("keep_bitmap", _bitmap_word_index(position))
        return word.isNull() | (bit_get(word, position % _BITS_PER_WORD) == 1)

    joined_df = join_results(docs_df, bitmaps_df).withColumn(
        "lines", split(text_or_empty("doc.text"), "\n")
    )
    kept_lines = when(col("keep_bitmap").isNull(), col("lines")).otherwise(
        F.filter("lines", is_line_kept)
    )
    return joined_df.withColumn("kept", kept_lines).select(
        "doc",
        "keep_bitmap",
        size("lines").cast("bigint").alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
        array_join("kept", "\n").alias("kept_text"),
    )


def drop_duplicate_lines(
    docs_df: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return every row of ``docs_df`` with duplicate lines removed, recomputing ``n_chars`` for changed rows."""
    deduped_doc = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs_df.columns:
        deduped_doc = deduped_doc.withField(
            "n_chars", length("kept_text").cast(docs_df.schema["n_chars"].dataType)
        )
    deduped_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, min_chars, min_documents)
    )
    return deduped_df.select(
        inline(array(when(col("n_dropped") > 0, deduped_doc).otherwise(col("doc"))))
    )


def _extract_line_occurrences(docs_df: DataFrame, min_chars: int) -> DataFrame:
    lines_df = select_keyed_texts(docs_df).select(
        *ROW_KEY, posexplode_outer(split("text", "\n")).alias("position", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    normalized_df = lines_df.where(length(trimmed_line) >= min_chars).withColumn(
        "key", lower_ascii(trimmed_line)
    )
    hash_cols = [
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    ]
    return normalized_df.select(*hash_cols, *ROW_KEY, "position")


def _with_first_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Add the first occurrence's id (``owner``) and the ``documents`` count per line hash and salt (``stripe``)."""
    num_partitions = shuffle_partitions(occurrences_df.sparkSession)
    salted_df = occurrences_df.withColumn(
        "stripe", _skew_salt(occurrences_df, num_partitions)
    )
    line_window = Window.partitionBy(*_LINE_HASH_COLUMNS, "stripe")
    ordered_window = line_window.orderBy(desc("doc_id"), "position")
    is_first = row_number().over(ordered_window) == 1
    flagged_df = salted_df.repartitionByRange(
        num_partitions, *_LINE_HASH_COLUMNS, "stripe"
    ).withColumns(
        {
            "is_first": is_first,
            "owner": first("doc_id").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "opens_document": is_first
            | ~lag("doc_id").over(ordered_window).eqNullSafe(col("doc_id")),
        }
    )
    return flagged_df.withColumn(
        "documents", count_if("opens_document").over(line_window)
    ).drop("opens_document")


def _skew_salt(occurrences_df: DataFrame, num_partitions: int) -> Column:
    """Return a per-document salt from 1 to ``num_partitions`` for hot lines, and 0 for all others.

    A line is hot if it would fill half a partition. Like the range boundaries, hot lines are estimated from a
    sample. Sampling affects only the partitioning, not the result.
    """
    sample_fraction = min(
        1.0, _SAMPLES_PER_PARTITION * num_partitions / max(occurrences_df.count(), 1)
    )
    counts_df = (
        occurrences_df.sample(sample_fraction, seed=0).groupBy("hash_high").count()
    )
    hot_keys = [
        row.hash_high
        for row in counts_df.where(col("count") > _SAMPLES_PER_PARTITION // 2).collect()
    ]
    return when(
        col("hash_high").isin(hot_keys), pmod(F.hash("doc_id"), lit(num_partitions)) + 1
    ).otherwise(0)


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / _BITS_PER_WORD).cast("int")


def _as_bitmaps(dropped_df: DataFrame) -> DataFrame:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col("position") % _BITS_PER_WORD
    )
    words_df = dropped_df.groupBy(
        *ROW_KEY, _bitmap_word_index(col("position")).alias("word")
    ).agg(bitwise_not(bit_or(bit_mask)).alias("bits"))
    entries = sort_array(collect_list(struct("word", "bits")))
    return words_df.groupBy(*ROW_KEY).agg(
        map_from_entries(entries).alias("keep_bitmap")
    )
