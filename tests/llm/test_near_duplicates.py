from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import spark_partition_id

from ratinglake.llm import near_duplicates
from ratinglake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ratinglake.llm.queries import near_duplicate_documents, read_table
from ratinglake.llm.set_sketch import JointEstimate, merge_sketches, sketch_sets
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def brute_force_near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(filter(shingles.get, texts), 2):
        intersection_size = len(shingles[left] & shingles[right])
        if 100 * intersection_size >= 75 * (
            len(shingles[left]) + len(shingles[right]) - intersection_size
        ):
            min_id, max_id = sorted((components[left], components[right]))
            components = {
                doc_id: min_id if component == max_id else component
                for doc_id, component in components.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in texts
    ]


def generate_hashes(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=count, dtype=np.uint64)


def test_merged_sketches_equal_sketch_of_union():
    hash_sets = [
        generate_hashes(seed, count) for seed, count in enumerate((0, 1, 30, 5000))
    ]
    assert (
        merge_sketches(sketch_sets(hash_sets, 240))
        == sketch_sets([np.concatenate(hash_sets)], 240)[0]
    ).all()


@pytest.mark.parametrize(
    ("common", "own", "others"),
    [(3, 1, 0), (750, 125, 125), (600, 0, 200), (300, 400, 300)],
)
def test_estimates_are_unbiased_with_no_false_negatives_at_threshold(
    common, own, others
):
    similarity = common / (common + own + others)
    estimates = []
    candidate_flags = []
    for seed in range(200):
        elements = generate_hashes(seed, own + common + others)
        left_sketch, right_sketch = sketch_sets(
            [elements[: own + common], elements[own:]], 240
        )
        estimate = JointEstimate(
            left_sketch, own + common, right_sketch[None], np.array([common + others])
        )
        estimates.append(estimate.similarity[0])
        candidate_flags.append(estimate.may_reach(0.75, 1e-8)[0])
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.01)
    assert set(candidate_flags) == {similarity >= 0.75}


def test_sample_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        near_duplicate_documents(spark, sample_dir), brute_force_near_duplicates(texts)
    )


@pytest.mark.parametrize("block_documents", [256, 6])
def test_large_clusters_transitive_chains_and_borderline_pairs_match_brute_force(
    spark, block_documents
):
    chain_words = generate_text(2, 600).split()
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 7)
        for seed in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(100 + seed // 2, 20)} end{seed}"
        for seed in range(60)
    ]
    texts += [
        " ".join(generate_text(200 + seed, 44).split()[:length])
        for seed in range(40)
        for length in (44, 34 - seed % 2)
    ]
    texts += [
        "One two",
        "one\tTWO\r\n",
        "one two three",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a\xa0a",
    ]
    random.Random(6).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts),
        SimilarityConfig(block_documents=block_documents),
    )
    assert_same_rows(
        groups_df.drop("text_hash"), brute_force_near_duplicates(dict(enumerate(texts)))
    )


def test_finds_near_duplicates_across_blocks_of_large_bucket(spark):
    # With one short band, most of these texts share their only bucket, and near-duplicates rarely share a block.
    texts = [
        f"{generate_text(3, 120)} {generate_text(100 + seed // 2, 25)} end{seed}"
        for seed in range(80)
    ]
    single_block_config, multi_block_config = (
        SimilarityConfig(bands=1, band_registers=1, block_documents=size)
        for size in (256, 4)
    )
    expected_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), single_block_config
    )
    assert expected_df.where("kept").count() < 45
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), multi_block_config),
        expected_df,
    )


@pytest.fixture
def passes(monkeypatch) -> list[list[Row]]:
    """Capture the tile rows of each comparison pass, with the ID of the partition that produced each row."""
    captured_passes = []
    original_links = near_duplicates._links

    def spy_on_links(tiles_df, config):
        captured_passes.append(
            tiles_df.select(
                "doc_id", "crowd", "tile", spark_partition_id().alias("task")
            ).collect()
        )
        return original_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    return captured_passes


def get_max_tile_size(passes: list[list[Row]]) -> int:
    return max(
        Counter(
            (i, row.crowd, row.tile) for i, rows in enumerate(passes) for row in rows
        ).values()
    )


def test_tile_size_is_bounded_for_large_duplicate_groups(spark, as_if_large, passes):
    texts = [
        *(f"{generate_text(1, 100)} {i}" for i in range(1500)),
        *[generate_text(2, 50)] * 1500,
    ]
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, texts)).select("doc_id"),
        [(0,), (1500,)],
    )
    assert get_max_tile_size(passes) < 350


def test_tile_size_is_bounded_for_near_duplicates_with_same_id(spark, passes):
    docs_df = make_df(
        spark,
        [(i // 200, f"{generate_text(1, 100)} {i}") for i in range(201)],
        DOCUMENT_SCHEMA,
    )
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(block_documents=20)
    )
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), [*[(0, 0)] * 200, (1, 0)]
    )
    assert get_max_tile_size(passes) < 50


def test_high_fanout_document_is_replicated_by_multiple_tasks(
    spark, passes, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_COPIES_PER_RUN", 2)
    texts = [
        *(f"{generate_text(1, 100)} {i}" for i in range(120)),
        f"{generate_text(1, 100)} {generate_text(2, 40)}",
    ]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(block_documents=4)
    )
    assert_same_rows(
        groups_df.drop("text_hash"), brute_force_near_duplicates(dict(enumerate(texts)))
    )
    for rows, doc_id in zip(passes, (0, 120), strict=True):
        assert len({row.task for row in rows if row.doc_id == doc_id}) > 1


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 30)
    long_text = generate_text(2, 400_000)
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (None, text),
        (3, None),
        (4, " "),
        (5, ""),
        (2, generate_text(3, 30)),
    ]
    docs_df = add_conflicting_columns(
        make_df(
            spark, [*rows, (6, long_text), (7, f"{long_text} end")], DOCUMENT_SCHEMA
        )
    )
    expected_components = [
        (1, 1),
        (1, 1),
        (2, 1),
        (None, None),
        (3, 3),
        (4, 4),
        (5, 5),
        (2, 2),
        (6, 6),
        (7, 6),
    ]
    assert_same_rows(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id"),
        expected_components,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "extra") for doc_id in (None, 1, 2, 3, 4, 5, 6)],
    )


def test_handles_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
