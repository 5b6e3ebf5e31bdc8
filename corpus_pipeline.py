"""From raw documents to token ids: drop toxic texts, shared lines and near duplicates, mix the domains, encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. Both classifiers are trained on the ``labels`` table in the data directory.

Edge cases are documented in each operator's module. In short: null texts are treated as empty and remain null,
duplicate rows pass through the first two stages and are deduplicated in the third, and empty input yields an
empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ratinglake.llm.line_dedup import drop_duplicate_lines
from ratinglake.llm.mixing import MixtureConfig, fit_mixture
from ratinglake.llm.near_duplicates import drop_near_duplicates
from ratinglake.llm.queries import (
    DOMAIN_WEIGHTS,
    load_domain_examples,
    tokenize_with_checksums,
    read_table,
    train_toxicity_model,
)
from ratinglake.scratch import Scratch, scratch_scope
from ratinglake.session import build_session
from ratinglake.sources.tables import Table

# Mixing follows deduplication, so it only downsamples overrepresented domains and never upsamples.
MIXTURE_CONFIG = MixtureConfig(DOMAIN_WEIGHTS, size=0.7, max_rate=1.0)


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the sentence-level model classifies as toxic."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each in only one. No documents are dropped."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the documents so that each domain has its target share of tokens."""
    return fit_mixture(
        docs, load_domain_examples(docs, sf_dir), MIXTURE_CONFIG
    ).resample(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with checksums of the ids and of the decoded text."""
    return tokenize_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("tokenizing", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch()
    for _, stage in STAGES:
        with scratch_scope():
            stage_input, docs = docs, scratch.save(stage(spark, docs, sf_dir))
        scratch.release(stage_input)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, stage_dir: str) -> DataFrame:
    """Run all stages, checkpointing each output under ``stage_dir`` so that reruns skip completed stages.

    An interrupted stage is rerun from the beginning. Use a new ``stage_dir`` when the data or settings change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint = Table(spark, f"{stage_dir}/{name}")
        if not checkpoint.is_written():
            with scratch_scope():
                checkpoint.replace(stage(spark, docs, sf_dir))
        docs = checkpoint.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's output, so that a stopped run can resume",
    )
    arguments = parser.parse_args()
    session = build_session()
    if arguments.stages:
        run_with_checkpoints(session, arguments.data, arguments.stages).write.parquet(
            arguments.output
        )
    else:
        run(session, arguments.data).write.parquet(arguments.output)
