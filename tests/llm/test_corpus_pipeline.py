from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from ratinglake.llm.queries import read_table
from ratinglake.scratch import materialize
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm import test_line_dedup, test_near_duplicates
from tests.llm.corpus import generate_text, add_conflicting_columns


def run_corpus_pipeline(docs_df, data_dir: str) -> list:
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(docs_df.sparkSession, outputs[-1], data_dir)))
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    return run_corpus_pipeline(read_table(spark, sample_dir, "documents"), sample_dir)


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    texts_by_stage = (
        dict(df.select("doc_id", "text").orderBy("doc_id").collect())
        for df in outputs[:-1]
    )
    raw, non_toxic, line_deduped, near_deduped, mixed = texts_by_stage
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    assert non_toxic.items() <= raw.items()
    assert sum(
        (doc_id in non_toxic) != is_toxic for doc_id, is_toxic in labels.items()
    ) >= 0.96 * len(labels)
    assert list(line_deduped.values()) == [
        text
        for _, text in test_line_dedup.brute_force_deduplicate_lines(
            list(non_toxic.values())
        )
    ]
    assert list(near_deduped) == [
        doc_id
        for doc_id, *_, is_kept in test_near_duplicates.brute_force_near_duplicates(
            line_deduped
        )
        if is_kept
    ]
    assert (
        mixed.items() <= near_deduped.items()
        and 0.6 < len(mixed) / len(near_deduped) < 0.8
    )
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed.items()
    ]
    assert_same_rows(outputs[-1].select("doc_id", "decoded_sha256"), digests)


def test_output_is_unchanged_by_repeated_executor_loss(
    spark, sample_dir, outputs, losing_executors
):
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), outputs[-1])


def test_interrupted_run_resumes_from_failed_stage(
    spark, sample_dir, outputs, tmp_path, monkeypatch
):
    def fail_while_writing(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error("stopped").cast("string"))

    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, fail_while_writing) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    assert_same_rows(
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path)),
        outputs[-1],
    )


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").where("doc_id < 100")
    rows = [
        {},
        {"doc_id": -1, "text": ""},
        {"doc_id": -2, "text": generate_text(1, 200_000, "xyz")},
    ]
    edge_case_df = make_df(
        spark,
        [*rows, *[{"doc_id": -3, "text": generate_text(2, 30, "xyz")}] * 2],
        docs_df.schema,
    )
    outputs = run_corpus_pipeline(
        add_conflicting_columns(docs_df.union(edge_case_df)), sample_dir
    )
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    counts = [
        df.where(~(col("doc_id") >= 0).eqNullSafe(True)).count() for df in outputs
    ]
    assert counts[:4] == [5, 5, 5, 4] and counts[4] == counts[5]


def test_all_stages_handle_empty_input(spark, sample_dir):
    assert run_corpus_pipeline(
        read_table(spark, sample_dir, "documents").limit(0), sample_dir
    )[-1].isEmpty()
