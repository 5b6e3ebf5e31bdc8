"""Document toxicity scoring and toxic sentence detection, trained on document-level labels only.

A document is a bag of sentences whose scores are combined by noisy-OR, so one abusive sentence in a long text
isn't averaged away. A sentence's features are its *cues*: words and word stems, selected with Spark, that are
much more frequent in toxic documents than in clean ones. Sentences without a cue score zero.

Edge cases: a null or empty text gets the model's base rate. Rows are scored independently and without truncation,
so null and duplicate ids have no effect. Without usable labels the model flags nothing as toxic. Other columns are
never read; they pass through unless an output column overwrites them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, struct, xxhash64

from ratinglake.llm.documents import sample_labelled_docs, text_or_empty
from ratinglake.llm.near_duplicates import find_near_duplicate_groups
from ratinglake.llm.noisy_or import Bags, NoisyOr
from ratinglake.llm.ragged import lengths_to_offsets
from ratinglake.llm.sentences import Sentences
from ratinglake.llm.workers import iter_byte_slices, prepare_workers
from ratinglake.scratch import materialize, scratch_scope

# A cue's minimum toxic document count, and its minimum frequency ratio between toxic and clean documents.
_MIN_TOXIC_DOCUMENTS = 3
_MIN_LIFT = 3
# Sample weights are rounded up to multiples of this, so that their sums are exact in any order.
_WEIGHT_UNIT = 2.0**-30

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)
_MODEL_SCHEMA = "cues array<string>, weights array<double>, bias double, leak double"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier. ``cues`` are words or stems (ending in ``*``); ``combiner`` has a weight for each."""

    cues: tuple[str, ...]
    combiner: NoisyOr

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 50_000
    ) -> ToxicityModel:
        """Train on the full text of at most ``max_rows`` documents that have a ``(doc_id, toxic)`` row in ``labels``.

        Each group of exact or near duplicates counts once. Spark selects the predictive cues; all their weights are
        then fitted in memory, using only the cue occurrences in the sample. Most weights end up at zero.
        """
        prepare_workers(docs.sparkSession)
        doc_labels = labels.select(
            "doc_id", col("toxic").cast("boolean").alias("label")
        )
        sample = sample_labelled_docs(
            docs.select("doc_id", text_or_empty().alias("text")), doc_labels, max_rows
        )
        with scratch_scope():
            examples = _with_sample_weights(
                materialize(sample.select("text", "label").distinct())
            )
            cues = _select_predictive_cues(examples)
            combiner = NoisyOr.fit(*_build_training_bags(examples, cues), len(cues))
        nonzero = np.flatnonzero(combiner.weights)
        return cls(
            tuple(cues[i] for i in nonzero),
            NoisyOr(combiner.weights[nonzero], combiner.bias, combiner.leak),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        cues, weights, bias, leak = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(tuple(cues), NoisyOr(np.array(weights, np.float64), bias, leak))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory, so that it can be reused to score unlabelled corpora."""
        row = (
            list(self.cues),
            self.combiner.weights.tolist(),
            self.combiner.bias,
            self.combiner.leak,
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    def score(self, docs: DataFrame, locate_from: float = 0.1) -> DataFrame:
        """Add ``score`` and ``sentences``, the code point spans of sentences scoring at least ``locate_from``."""
        scored = docs.select(
            struct("*").alias("doc"),
            self._verdict(docs.sparkSession, locate_from).alias("verdict"),
        )
        row = (
            col("doc")
            .withField("score", col("verdict.score"))
            .withField("sentences", col("verdict.sentences"))
        )
        return scored.select(row.alias("doc")).select("doc.*")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.where(
            self._verdict(docs.sparkSession, locate_from=1.0)["score"] < threshold
        )

    def judge(self, texts: pa.Array, locate_from: float) -> pa.StructArray:
        """Predict the ``score`` and the toxic ``sentences`` of each text in a batch."""
        sentences = Sentences(texts)
        bags, sentence_ids = sentences.as_bags(self.cues)
        sentence_scores, scores = self.combiner.scores(bags)
        flagged = sentence_scores >= locate_from
        fields = [*sentences.spans(sentence_ids[flagged]), sentence_scores[flagged]]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        span_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(bags.bags[flagged], minlength=len(texts))),
            spans,
        )
        return pa.StructArray.from_arrays([scores, span_lists], ["score", "sentences"])

    def _verdict(self, spark: SparkSession, locate_from: float) -> Column:
        prepare_workers(spark)

        @arrow_udf(_PREDICTION_SCHEMA)
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.judge(texts[rows], locate_from)
                    for rows in iter_byte_slices(texts)
                ]
            )

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference to the prediction.
        return score_texts.asNondeterministic()(text_or_empty())


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add the sample weight ``share``: 1 / the size of each text's group of near duplicates with the same label.

    Near duplicates are downweighted rather than dropped, since the few words that differ may be the toxic ones.
    """
    keyed = examples.withColumn("doc_id", xxhash64("text", "label"))
    group_keys = ["component_id", "label"]
    with scratch_scope() as scope:
        members = find_near_duplicate_groups(keyed).join(
            broadcast(keyed.drop("text")), "doc_id"
        )
        sizes = members.groupBy(*group_keys).count().where(col("count") > 1)
        weight = ceil(1 / (col("count") * _WEIGHT_UNIT)) * _WEIGHT_UNIT
        weights = scope.export(
            members.join(broadcast(sizes), group_keys).select(
                "doc_id", weight.alias("share")
            )
        )
    return (
        keyed.join(broadcast(weights), "doc_id", "left")
        .fillna({"share": 1.0})
        .drop("doc_id")
    )


def _iter_sentence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Sentences, np.ndarray, np.ndarray]]:
    for chunk in (
        batch[rows] for batch in batches for rows in iter_byte_slices(batch["text"])
    ):
        yield Sentences(chunk["text"]), chunk["label"].to_numpy(
            zero_copy_only=False
        ), chunk["share"].to_numpy()


def _select_predictive_cues(examples: DataFrame) -> list[str]:
    """Return the cues that meet the minimum toxic document count and lift, counting documents by sample weight."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sentences, is_toxic, weights in _iter_sentence_batches(batches):
            cues, codes, text_ids = sentences.cues_by_text()
            toxic, clean = (
                np.bincount(codes, (weights * mask)[text_ids], len(cues))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {
                    "cue": cues,
                    "toxic": toxic.astype(float),
                    "clean": clean.astype(float),
                }
            )

    totals = dict(examples.groupBy("label").sum("share").collect())
    n_toxic = totals.get(True)
    n_clean = totals.get(False)
    if not n_toxic or not n_clean:
        return []
    partial_counts = examples.mapInArrow(
        count_cues, "cue string, toxic double, clean double"
    )
    counts = partial_counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    predictive = counts.where(
        (toxic >= _MIN_TOXIC_DOCUMENTS)
        & (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
    )
    return sorted(row.cue for row in predictive.select("cue").collect())


def _build_training_bags(
    examples: DataFrame, cues: list[str]
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Collect bags of sentences with cues, their labels and sample weights, in an order independent of partitioning."""

    def find_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sentences, is_toxic, weights in _iter_sentence_batches(batches):
            bags, _ = sentences.as_bags(cues)
            per_sentence = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(bags.instances)), bags.features
            )
            per_text = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(bags.bags, None, bags.n_bags)),
                per_sentence,
            )
            yield pa.record_batch(
                {"label": is_toxic, "share": weights, "sentences": per_text}
            )

    featurized = examples.mapInArrow(
        find_cues, "label boolean, share double, sentences array<array<int>>"
    )
    table = (
        featurized.withColumn("order", xxhash64("label", "share", "sentences"))
        .toArrow()
        .sort_by("order")
    )
    per_text = table["sentences"].combine_chunks()
    per_sentence = per_text.flatten()
    instances, bags = (
        pc.list_parent_indices(lists).to_numpy() for lists in (per_sentence, per_text)
    )
    labels = table["label"].to_numpy()
    weights = table["share"].to_numpy()
    return (
        Bags(per_sentence.flatten().to_numpy(), instances, bags, len(table)),
        labels,
        weights,
    )
