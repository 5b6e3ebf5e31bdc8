"""Tests for the toxicity model. All toxic words used here are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from ratinglake.llm.queries import (
    is_held_out,
    read_table,
    train_toxicity_model,
    toxicity_scores,
)
from ratinglake.llm.toxicity import ToxicityModel
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

TOXIC_WORDS = ("zwibbex", "quixwaz", "vözzjaw")
LABEL_SCHEMA = "doc_id bigint, toxic int"


def made_up(seed: int) -> tuple[str, list[str]]:
    """Return a synthetic text and the sentences in it that contain a toxic word."""
    rng = random.Random(seed)
    sentences = [
        f"Ève {generate_text(1000 * seed + i, 8)}." for i in range(rng.randint(2, 12))
    ]
    toxic_indices = sorted(
        rng.sample(range(len(sentences)), rng.choice([0, 0, 0, 1, 2]))
    )
    for i in toxic_indices:
        sentences[i] = sentences[i].replace(" ", f" {rng.choice(TOXIC_WORDS)}, ", 1)
    return rng.choice(" \n").join(sentences), [sentences[i] for i in toxic_indices]


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_sentences = zip(*map(made_up, range(400)))
    labels = [
        *(
            (doc_id, int(bool(sentences)))
            for doc_id, sentences in enumerate(toxic_sentences)
        ),
        (None, 1),
        (5, None),
        (999, 1),
    ]
    return ToxicityModel.fit(
        add_conflicting_columns(make_documents_df(spark, [*texts, None])),
        make_df(spark, labels * 2, LABEL_SCHEMA),
    )


def test_locates_toxic_sentences_from_document_labels(spark, model):
    texts, toxic_sentences = zip(*map(made_up, range(400, 500)))
    rows = model.score(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [
        [row.text[span.start : span.end] for span in row.sentences] for row in rows
    ] == list(toxic_sentences)
    assert [row.score >= 0.5 for row in rows] == list(map(bool, toxic_sentences))


def test_sentence_scores_combine_by_noisy_or(model):
    baseline, prediction = model.judge(
        pa.array(["", "A “VÖZZJAW”! So zwibbex"]), locate_from=0
    ).to_pylist()
    p_all_clean = np.prod(
        [1 - sentence["score"] for sentence in prediction["sentences"]]
    )
    assert len(prediction["sentences"]) == 2
    assert 1 - prediction["score"] == pytest.approx(
        (1 - baseline["score"]) * p_all_clean
    )


def test_reloaded_model_returns_same_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = pa.array([made_up(seed)[0] for seed in range(400, 430)])
    assert ToxicityModel.load(spark, str(tmp_path / "model")).judge(
        texts, 0.1
    ) == model.judge(texts, 0.1)


def fit_toxicity_model(
    spark, toxic_texts: list[str], clean_texts: list[str]
) -> ToxicityModel:
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    return ToxicityModel.fit(
        make_documents_df(spark, toxic_texts + clean_texts),
        make_df(spark, labels, LABEL_SCHEMA),
    )


def predict_toxic(model: ToxicityModel, texts: list[str]) -> list[bool]:
    return [
        prediction["score"] >= 0.5
        for prediction in model.judge(pa.array(texts), 1.0).to_pylist()
    ]


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    examples = list(map(made_up, range(400)))
    long_clean_text = generate_text(10**7, 3000)
    near_duplicates = [
        f"{replace_random_words(long_clean_text, seed, 3)}. You {TOXIC_WORDS[0]}!"
        for seed in range(200)
    ]
    toxic_texts = [text for text, toxic_spans in examples if toxic_spans]
    clean_texts = [text for text, toxic_spans in examples if not toxic_spans]
    model = fit_toxicity_model(spark, toxic_texts + near_duplicates, clean_texts)
    texts, toxic_sentences = zip(*map(made_up, range(400, 500)))
    assert predict_toxic(model, [*texts, long_clean_text]) == [
        *map(bool, toxic_sentences),
        False,
    ]


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    toxic_words = [f"{i:04}" for i in range(4500)]
    toxic_texts = [
        f"{prefix} {word}" for prefix in ("you", "a", "so") for word in toxic_words
    ]
    clean_texts = [
        f"{prefix} x{i}" for prefix in ("you", "a", "so") for i in range(6000)
    ]
    model = fit_toxicity_model(spark, toxic_texts, clean_texts)
    assert all(predict_toxic(model, toxic_words)) and not any(
        predict_toxic(model, clean_texts)
    )


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels_df = read_table(spark, large_sample_dir, "labels")
    scores_pdf = (
        toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    true_positives = (scores_pdf.predicted & scores_pdf.toxic).sum()
    assert (
        true_positives >= 0.85 * scores_pdf.toxic.sum()
        and true_positives >= 0.95 * scores_pdf.predicted.sum()
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_model = train_toxicity_model(docs_df, sample_dir)
    flipped_model = train_toxicity_model(docs_df.repartition(3), str(tmp_path))
    assert (
        baseline_model.cues == flipped_model.cues
        and (baseline_model.combiner.weights == flipped_model.combiner.weights).all()
    )


def test_handles_edge_case_rows(spark, model):
    long_text = "Nothing to see here. " * 150_000
    rows = [
        (None, "zwibbex"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, long_text),
        (4, f"{long_text}quixwaz"),
    ]
    docs_df = add_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    predictions_df = model.score(docs_df).select(
        "doc_id", col("score") >= 0.5, "verdict"
    )
    assert_same_rows(
        predictions_df, [(doc_id, doc_id in (None, 4), "extra") for doc_id, _ in rows]
    )
    assert_same_rows(model.drop_toxic(docs_df), docs_df.where("doc_id < 4"))
    assert model.score(docs_df.where("doc_id < 0")).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_drops_nothing_when_training_labels_lack_a_class(spark, labels):
    docs_df = make_documents_df(spark, ["some words", "zwibbex"])
    assert_same_rows(
        ToxicityModel.fit(docs_df, make_df(spark, labels, LABEL_SCHEMA)).drop_toxic(
            docs_df
        ),
        docs_df,
    )
