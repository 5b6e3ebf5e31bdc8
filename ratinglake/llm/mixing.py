"""Resample a corpus of multi-domain documents to target domain weights using only built-in DataFrame functions.

Document ``i`` has ``t[i]`` tokens, belongs to domain ``d`` with probability ``p[i][d]``, and is sampled ``rate[i]``
times on average. The mixture then contains ``sum(rate[i] * t[i] * p[i][d])`` tokens of ``d``. Projected gradient
descent fits the rates to the targets by least squares. Each step is one aggregation over a narrow table, and only
one value per domain is collected to the driver. Nothing is grouped by domain or source, so neither can cause skew.

Edge cases: null or empty text has no tokens and gets the rate of an average document. Rows with the same id and
text each contribute to the token totals and get the same result. Null ids are treated like any other id. Empty
input produces an empty mixture.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from ratinglake.llm.documents import ROW_KEY, join_results
from ratinglake.llm.domains import DomainModel
from ratinglake.scratch import Scratch

_log = logging.getLogger(__name__)

# Each step nests the rate expression deeper, so checkpoint the rates after this many steps.
_CHECKPOINT_INTERVAL = 8
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain ``weights``, mixture ``size`` as a fraction of the corpus, and the maximum sampling rate."""

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        if (
            not any(self.weights.values())
            or min(*self.weights.values(), self.size, self.max_rate) < 0
        ):
            raise ValueError(
                "A recipe needs a positive weight, and none of its numbers may be negative."
            )


@dataclass(frozen=True)
class Mixture:
    """Fitted ``rates``, with columns ``(doc_id, text_hash, n_tokens, posteriors, rate)``, and tokens per domain."""

    rates: DataFrame
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]
    converged: bool

    def draw(self, seed: int = 0) -> DataFrame:
        """Add a ``copies`` column by unbiased stochastic rounding of the rate, using a seeded hash of the row key."""
        uniform_sample = (
            pmod(xxhash64(lit(seed), *ROW_KEY), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE
        )
        base_copies = floor("rate")
        return self.rates.withColumn(
            "copies",
            (
                base_copies + (uniform_sample < col("rate") - base_copies).cast("int")
            ).cast("int"),
        )

    def resample(self, docs_df: DataFrame, seed: int = 0) -> DataFrame:
        """Return the sampled number of copies of each row in ``docs_df``, preserving all columns."""
        joined_df = join_results(docs_df, self.draw(seed).select(*ROW_KEY, "copies"))
        return joined_df.where(col("copies") > 0).select(
            inline(array_repeat("doc", col("copies")))
        )


def fit_mixture(
    docs_df: DataFrame, labelled_df: DataFrame, config: MixtureConfig
) -> Mixture:
    """Train a model of the configured domains on ``(text, domain)`` rows, then fit sampling rates for ``docs_df``."""
    return fit_rates(
        DomainModel.fit(labelled_df, list(config.weights)).memberships(docs_df), config
    )


def fit_rates(
    memberships_df: DataFrame,
    config: MixtureConfig,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit a sampling ``rate`` between 0 and ``max_rate`` for each row from its ``n_tokens`` and ``posteriors``.

    Posteriors must follow the domain order of ``config.weights``. If the corpus cannot meet a target, the rates
    get as close as possible. The fit converges when no domain total changes by more than ``tolerance`` times the
    token budget in one step. A warning is logged if it does not converge within ``max_steps``.
    """
    scratch = Scratch()
    checkpoint_df = scratch.save(memberships_df)
    domains = list(config.weights)
    available_tokens = _sum_tokens_by_domain(checkpoint_df, lit(1.0), len(domains))
    token_budget = config.size * sum(available_tokens)
    targets = [
        token_budget * weight / sum(config.weights.values())
        for weight in config.weights.values()
    ]

    initial_rate = float(min(config.size, config.max_rate))
    rate, totals, converged = (
        lit(initial_rate),
        [initial_rate * tokens for tokens in available_tokens],
        False,
    )
    for step in range(1, max_steps + 1):
        # Weighting errors by 1 / available_tokens and rates by tokens bounds curvature by 1, so step size 1 is safe.
        errors = [
            (total - target) / (tokens or 1)
            for total, target, tokens in zip(totals, targets, available_tokens)
        ]
        rate = least(
            greatest(rate - _gradient(errors), lit(0.0)), lit(float(config.max_rate))
        )
        previous_totals, totals = totals, _sum_tokens_by_domain(
            checkpoint_df, rate, len(domains)
        )
        converged = all(
            abs(new - old) <= tolerance * token_budget
            for new, old in zip(totals, previous_totals)
        )
        if converged:
            break
        if step % _CHECKPOINT_INTERVAL == 0:
            previous_df = checkpoint_df
            checkpoint_df = scratch.save(checkpoint_df.withColumn("rate", rate))
            rate = col("rate")
            scratch.release(previous_df)
    if not converged:
        _log.warning("The mixing rates still changed after %d steps.", max_steps)
    return Mixture(
        checkpoint_df.withColumn("rate", rate),
        dict(zip(domains, targets)),
        dict(zip(domains, totals)),
        converged,
    )


def _gradient(errors: Sequence[float]) -> Column:
    return sum(col("posteriors")[i] * error for i, error in enumerate(errors))


def _sum_tokens_by_domain(df: DataFrame, rate: Column, n_domains: int) -> list[float]:
    weighted_df = df.select("posteriors", (rate * col("n_tokens")).alias("tokens"))
    totals_df = weighted_df.agg(
        *(F.sum(col("tokens") * col("posteriors")[i]) for i in range(n_domains))
    )
    return [total or 0.0 for total in totals_df.first()]
