"""A naive Bayes classifier that estimates a text's probability per domain, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    least,
    lit,
    log,
    posexplode_outer,
    xxhash64,
    zeroifnull,
)

from ratinglake.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    text_or_empty,
    extract_words,
)
from ratinglake.scratch import materialize

# Number of feature hashing buckets. This bounds the model size regardless of the vocabulary.
NUM_BUCKETS = 1 << 16

# Words aren't independent, so cap the effective word count to avoid overconfident posteriors on mixed-domain text.
EVIDENCE_WORDS = 16

# Interpolation weight of the pooled word distribution when smoothing each domain's distribution.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class DomainModel:
    """A fitted classifier. ``weights`` holds each domain's log-likelihood ratio to the pooled data, per ``bucket``."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, domains: Sequence[str]) -> DomainModel:
        """Fit the model on ``(text, domain)`` rows, ignoring those whose domain is null or not in ``domains``.

        A domain with no training words gets a zero prior. If no domain has any, the priors are uniform.
        """
        examples = labelled.where(col("domain").isin(*domains)).select(
            "domain", text_or_empty().alias("text")
        )
        words = examples.select(
            "domain", explode_outer(extract_words(col("text"))).alias("word")
        ).dropna()
        domain_counts = array(
            *(count_if(col("domain") == domain) for domain in domains)
        )
        counts = materialize(
            words.groupBy(_word_bucket().alias("bucket")).agg(
                domain_counts.alias("counts")
            )
        )

        indices = range(len(domains))
        totals = counts.agg(
            *(zeroifnull(F.sum(col("counts")[i])) for i in indices)
        ).first()
        pooled_prob = sum(col("counts")[i] for i in indices) / max(sum(totals), 1)
        likelihood_ratios = [
            col("counts")[i] / max(totals[i], 1) / pooled_prob for i in indices
        ]
        log_ratios = array(
            *(log((1 - _SMOOTHING) * ratio + _SMOOTHING) for ratio in likelihood_ratios)
        )
        priors = [
            total / sum(totals) if any(totals) else 1 / len(domains) for total in totals
        ]
        return cls(
            tuple(domains),
            tuple(priors),
            counts.select("bucket", log_ratios.alias("weights")),
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Score ``docs`` and return ``(doc_id, text_hash, n_tokens, posteriors)``.

        ``n_tokens`` counts words, and ``posteriors`` follows the order of ``domains``. Null or empty text gets the
        priors. Rows with the same id (including null) and text are merged into one, with their token counts summed.
        """
        texts = select_keyed_texts(docs)
        words = texts.select(
            *ROW_KEY,
            posexplode_outer(extract_words(col("text"))).alias("position", "word"),
        )
        weighted = words.join(
            broadcast(self.weights), _word_bucket() == col("bucket"), "left"
        )
        indices = range(len(self.domains))
        # A text's words are contiguous, so partial aggregation reduces them to one row before the shuffle.
        means = weighted.groupBy(*ROW_KEY).agg(
            count("word").alias("n_tokens"),
            zeroifnull(F.max("position") + 1).alias("text_words"),
            array(*(avg(zeroifnull(col("weights")[i])) for i in indices)).alias(
                "means"
            ),
        )
        effective_words = least("text_words", lit(EVIDENCE_WORDS))
        odds = [
            self.priors[i]
            * exp(effective_words * (col("means")[i] - array_max("means")))
            for i in indices
        ]
        total = sum(col("odds")[i] for i in indices)
        posteriors = array(*(col("odds")[i] / total for i in indices))
        return means.withColumn("odds", array(*odds)).select(
            *ROW_KEY, "n_tokens", posteriors.alias("posteriors")
        )


def _word_bucket() -> Column:
    return xxhash64("word").bitwiseAND(NUM_BUCKETS - 1)
