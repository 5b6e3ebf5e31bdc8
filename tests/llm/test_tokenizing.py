from __future__ import annotations

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglake.llm.byte_pairs import BUCKET_WIDTHS
from ratinglake.llm.queries import RANK_FILE, read_table, token_digests
from ratinglake.llm.tokenizing import SPLIT_PATTERN, Tokenizer, Vocabulary
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, add_conflicting_columns


def load(filename: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"]) / filename
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference_encoding = tiktoken.Encoding(
        filename, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary.load(path), reference_encoding


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(request):
    return load(request.param)


def assert_tokenizers_match(codecs, texts: list[str]) -> None:
    vocabulary, reference_encoding = codecs
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\t\xa0\x1c\x85'stlre1٣é漢😀<|>")))
def test_arbitrary_text_encoding_matches_tiktoken(codecs, texts):
    assert_tokenizers_match(codecs, texts)


def test_code_point_splitting_matches_tiktoken(codecs):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_tokenizers_match(
        codecs,
        [
            "'s".join(chars[start : start + 4096])
            for start in range(0, len(chars), 4096)
        ],
    )


def test_pieces_at_and_above_bucket_boundaries_match_tiktoken(codecs):
    rng = random.Random(5)
    lengths = [*(width + offset for width in BUCKET_WIDTHS for offset in (0, 1)), 5000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "the", "=-", " ", "é語")
    ]
    assert_tokenizers_match(codecs, [*texts, "<|endoftext|>"])


def test_piece_in_vocabulary_encodes_as_single_token():
    vocabulary = Vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"abc": 256}
    )
    assert vocabulary.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        list(b"abcd"),
    ]


def test_sample_digests_match_tiktoken(spark, sample_dir):
    _, reference_encoding = load(RANK_FILE)
    expected = []
    for row in read_table(spark, sample_dir, "documents").collect():
        token_ids = np.array(reference_encoding.encode_ordinary(row.text), "<u4")
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(row.text.encode()).hexdigest(),
            )
        )
    assert_same_rows(token_digests(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    tokenizer = Tokenizer(spark, load(RANK_FILE)[0])
    rows = [
        (None, "a b"),
        (1, None),
        (1, None),
        (2, ""),
        (3, "ab" * 150_000),
        (4, "some words " * 300_000),
    ]
    docs_df = add_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    decoded_df = tokenizer.decode(tokenizer.encode(docs_df)).select(
        "doc_id", "decoded", "words"
    )
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").encode(), "extra") for doc_id, text in rows]
    )
    assert tokenizer.decode(tokenizer.encode(docs_df.where("doc_id < 0"))).isEmpty()

    token_ids_df = make_df(
        spark,
        [(1, None), (2, [64, None]), (3, [10**6]), (4, [-1])],
        "n int, token_ids array<int>",
    )
    assert_same_rows(
        tokenizer.decode(token_ids_df).select("n", "decoded"),
        [(1, b""), (2, None), (3, None), (4, None)],
    )
