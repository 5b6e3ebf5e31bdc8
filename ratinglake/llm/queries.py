"""Queries that run the operators with production settings on the full tables in a data directory.

The directory holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``conversations`` as ``NAME.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    length,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from ratinglake.llm.chats import format_chats
from ratinglake.llm.documents import sample_labelled_docs
from ratinglake.llm.html_templates import extract_articles
from ratinglake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from ratinglake.llm.mixing import MixtureConfig, fit_mixture
from ratinglake.llm.near_duplicates import find_near_duplicate_groups
from ratinglake.llm.neighbours import PostingIndex
from ratinglake.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from ratinglake.llm.tokenizing import Tokenizer, Vocabulary, pack_token_ids
from ratinglake.llm.toxicity import ToxicityModel
from ratinglake.scratch import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"

# Training mixture weights: relative to a crawl, smaller languages are upsampled and low-quality text is downsampled.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.50, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.04}
DOMAIN_TRAINING_ROWS = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose toxicity labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels that aren't held out."""
    return ToxicityModel.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    )


def load_domain_examples(docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample labelled documents as ``(text, domain)``. The domain is the language, or ``low_quality`` for label 0."""
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    sample = sample_labelled_docs(
        docs.select("doc_id", "text", "lang"), labels, DOMAIN_TRAINING_ROWS
    )
    return sample.select(
        "text",
        when(col("label") == 0, LOW_QUALITY).otherwise(col("lang")).alias("domain"),
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents using the rank file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)``.
    """
    rank_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    tokenizer = Tokenizer(docs.sparkSession, Vocabulary.load(rank_file))
    return tokenizer.decode(
        tokenizer.encode(docs.select("doc_id", "text")).drop("text")
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_articles(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PostingIndex.build(vectors).search(
        vectors.where(col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines cross-document deduplication drops per document, with a checksum of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed rules and whether it passes the standard policy."""
    rule_results = materialize(evaluate_rules(read_table(spark, data_dir, "documents")))
    return apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (BASE_POLICY.failures() != 0).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a corpus-sized mixture."""
    docs = read_table(spark, data_dir, "documents")
    sampled = fit_mixture(
        docs, load_domain_examples(docs, data_dir), MixtureConfig(DOMAIN_WEIGHTS)
    ).draw()
    posterior_cols = [
        col("posteriors")[i].alias(f"p_{domain}")
        for i, domain in enumerate(DOMAIN_WEIGHTS)
    ]
    return sampled.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    return tokenize_with_checksums(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, number of flagged sentences and highest-scoring sentence span."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    top_span = array_max(
        transform(
            "sentences", lambda span: struct(span["score"], span["start"], span["end"])
        )
    )
    return (
        train_toxicity_model(docs, data_dir)
        .score(docs)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            size("sentences").alias("n_offending"),
            top_span["start"].alias("worst_start"),
            top_span["end"].alias("worst_end"),
        )
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with assistant spans, dropping any that are a prefix of another."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    return chats.withColumn("trained_spans", to_json("trained_spans"))
