from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratinglake.llm.domains import DomainModel
from ratinglake.llm.mixing import MixtureConfig, fit_mixture, fit_rates
from ratinglake.llm.queries import DOMAIN_WEIGHTS, mixing_rates, read_table
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)

MEMBERSHIP_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_tokens bigint, posteriors array<double>"
)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(1, 3000, "ab"), "first"),
        (generate_text(2, 3000, "yz"), "last"),
        (None, "last"),
        ("ab", None),
    ]
    return make_df(spark, rows, "text string, domain string")


@pytest.fixture(scope="module")
def soft(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 1000, 3000)
    posteriors = rng.dirichlet([1.2, 0.4, 0.2], 3000)
    return make_df(
        spark,
        zip(range(3000), range(3000), token_counts.tolist(), posteriors.tolist()),
        MEMBERSHIP_SCHEMA,
    )


def test_rates_meet_token_targets_with_soft_memberships(soft):
    mixture = fit_rates(soft, MixtureConfig({"a": 2, "b": 1, "c": 1}, size=0.8))
    sampled_pdf = mixture.draw().toPandas()
    contributions = (
        np.stack(sampled_pdf.posteriors) * sampled_pdf.n_tokens.to_numpy()[:, None]
    )
    targets = 0.8 * sampled_pdf.n_tokens.sum() * np.array([0.5, 0.25, 0.25])
    assert mixture.converged and sampled_pdf.rate.between(0, 4).all()
    assert sampled_pdf.rate @ contributions == pytest.approx(targets, rel=0.005)
    assert list(mixture.expected_tokens.values()) == pytest.approx(
        sampled_pdf.rate @ contributions
    )
    assert sampled_pdf.copies @ contributions == pytest.approx(targets, rel=0.05)
    assert (abs(sampled_pdf.copies - sampled_pdf.rate) < 1).all()


def test_rate_is_capped_when_target_is_unreachable(spark):
    memberships_df = make_df(
        spark,
        [(1, 1, 900, [1.0, 0.0, 0.0]), (2, 2, 100, [0.0, 1.0, 0.0])],
        MEMBERSHIP_SCHEMA,
    )
    mixture = fit_rates(
        memberships_df,
        MixtureConfig({"large": 0.45, "small": 0.45, "absent": 0.1}, max_rate=2),
    )
    assert_same_rows(mixture.rates.select("doc_id", "rate"), [(1, 0.5), (2, 2.0)])


def test_non_convergence_is_reported(soft, caplog):
    assert not fit_rates(
        soft, MixtureConfig({"a": 0, "b": 1, "c": 1}), max_steps=1
    ).converged
    assert "still changed" in caplog.text


def test_mixed_text_belongs_to_both_domains(spark, labelled):
    texts = [
        generate_text(3, 200, "ab"),
        generate_text(4, 200, "yz"),
        f"{generate_text(5, 100, 'ab')} {generate_text(5, 100, 'yz')}",
        None,
    ]
    model = DomainModel.fit(labelled, ["first", "last", "unseen"])
    rows = (
        model.memberships(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.n_tokens for row in rows] == [200, 200, 200, 0]
    p_first = [row.posteriors[0] for row in rows]
    assert (
        p_first[0] > 0.99
        and p_first[1] < 0.01
        and 0.05 < p_first[2] < 0.95
        and p_first[3] == 0.5
    )
    assert {row.posteriors[2] for row in rows} == {0}


def test_sample_matches_domain_weights_and_detects_unlabelled_languages(
    spark, sample_dir
):
    rates_df = mixing_rates(spark, sample_dir)
    domain_tokens = (
        F.sum(col("rate") * col("n_tokens") * col(f"p_{name}"))
        for name in DOMAIN_WEIGHTS
    )
    shares = rates_df.agg(
        *(tokens / F.sum("n_tokens") for tokens in domain_tokens)
    ).first()
    assert list(shares) == pytest.approx(list(DOMAIN_WEIGHTS.values()), abs=1e-3)
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    unlabelled_rows = (
        rates_df.join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left_anti")
        .where("p_low_quality < 0.5")
        .collect()
    )
    assert np.mean([row[f"p_{row.lang}"] > 0.5 for row in unlabelled_rows]) > 0.97


def test_duplicate_rows_count_towards_domain_tokens(spark, labelled):
    duplicate_row = (1, generate_text(3, 50, "ab"))
    unique_row = (2, generate_text(4, 250, "yz"))
    docs_df = make_df(spark, [*[duplicate_row] * 10, unique_row], DOCUMENT_SCHEMA)
    mixture = fit_mixture(
        docs_df, labelled, MixtureConfig({"first": 1, "last": 1}, size=4 / 3)
    )
    assert_same_rows(mixture.resample(docs_df), [duplicate_row] * 10 + [unique_row] * 2)
    assert list(mixture.expected_tokens.values()) == pytest.approx([500, 500], rel=1e-3)


def test_handles_edge_case_rows(spark, labelled):
    text = generate_text(3, 20, "ab")
    docs_df = add_conflicting_columns(
        make_df(
            spark,
            [(1, text), (1, text), (None, text), (2, None), (3, "aba " * 200_000)],
            DOCUMENT_SCHEMA,
        )
    )
    mixture = fit_mixture(docs_df, labelled, MixtureConfig({"first": 1}, size=2))
    assert_same_rows(
        mixture.rates.select("doc_id", "n_tokens"),
        [(1, 40), (None, 20), (2, 0), (3, 200_000)],
    )
    assert_same_rows(mixture.resample(docs_df), docs_df.union(docs_df))


def test_handles_empty_tables(spark, labelled):
    docs_df = make_documents_df(spark, ["some words", "others"])
    config = MixtureConfig({"first": 1, "last": 3})
    assert (
        fit_mixture(docs_df.limit(0), labelled, config)
        .resample(docs_df.limit(0))
        .isEmpty()
    )
    assert_same_rows(
        fit_mixture(docs_df, labelled.limit(0), config).resample(docs_df), docs_df
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({"a": 2, "b": -1})
