"""Byte-level BPE encoding and decoding of a text column, without a shuffle.

Edge cases: a null or empty text has no tokens, and a null list of ids decodes to empty bytes. A list with a null or
unknown id decodes to null. Special tokens are treated as ordinary text. Rows are processed independently, with
memory proportional to the longest text. Other columns pass through unless an output column overwrites them.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ratinglake.llm.byte_pairs import PairTable, merge_pieces
from ratinglake.llm.documents import text_or_empty
from ratinglake.llm.ragged import (
    to_binary_array,
    index_ranges,
    lengths_to_offsets,
    texts_to_bytes,
)
from ratinglake.llm.workers import iter_byte_slices, prepare_workers

# Pre-tokenizes a text into separately encoded pieces: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def _build_new_unicode_pattern() -> str:
    """Build a pattern matching the letters and digits that ``regex`` recognizes but Arrow doesn't yet.

    tiktoken uses the same Unicode version as Arrow (16.0), so it splits these off as unknown symbols.
    """
    code_points = np.setdiff1d(
        np.arange(sys.maxunicode + 1), np.arange(0xD800, 0xE000), assume_unique=True
    )
    letters = pa.array(
        regex.findall(
            r"[\p{L}\p{N}]", code_points.astype("<u4").tobytes().decode("utf-32-le")
        )
    )
    return "[\U0010ffff{}]".format(
        "".join(letters.filter(pc.invert(pc.utf8_is_alnum(letters))).to_pylist())
    )


class Vocabulary:
    """A BPE vocabulary in which each token's rank is its id. Every single byte must be a token."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        self._new_letters = _build_new_unicode_pattern()
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing groups.")

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line. Executors don't need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. BPE merging runs once per distinct piece in the batch."""
        pieces, piece_offsets = [], [0]
        for text, has_new_chars in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, self._new_letters).to_pylist(),
        ):
            if has_new_chars:
                masked = regex.sub(self._new_letters, "\N{REPLACEMENT CHARACTER}", text)
                pieces += [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]
            else:
                pieces += self._pattern.findall(text or "", concurrent=False)
            piece_offsets.append(len(pieces))
        dict_encoded = (
            pa.array(pieces, pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        ids, offsets = merge_pieces(
            *texts_to_bytes(dict_encoded.dictionary), self._pairs
        )
        starts, counts = offsets[:-1], np.diff(offsets)
        # A piece that exactly matches a token is encoded as that token, even if merging wouldn't produce it.
        exact_ids = (
            pc.index_in(dict_encoded.dictionary, self._tokens).fill_null(-1).to_numpy()
        )
        ids[starts[exact_ids >= 0]], counts[exact_ids >= 0] = (
            exact_ids[exact_ids >= 0],
            1,
        )

        codes = dict_encoded.indices.to_numpy()
        text_offsets = lengths_to_offsets(counts[codes])[piece_offsets]
        return pa.ListArray.from_arrays(
            text_offsets, ids[index_ranges(starts[codes], counts[codes])]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pa.array(
            map(self._decode_one, id_lists), pa.binary(), size=len(id_lists)
        )

    def _decode_one(self, ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid:
            return b""
        try:
            tokens = self._tokens.take(ids.values)
        except IndexError:
            return None
        return None if tokens.null_count else texts_to_bytes(tokens)[0].tobytes()


class Tokenizer:
    """Encodes and decodes DataFrames using a broadcast vocabulary, whose size is independent of the corpus."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``token_ids`` column."""
        vocabulary = self._vocabulary

        @arrow_udf("array<int>")
        def encode_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    vocabulary.value.encode(texts[rows])
                    for rows in iter_byte_slices(texts)
                ]
            )

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every reference to the ids.
        return docs.withColumn(
            "token_ids", encode_texts.asNondeterministic()(text_or_empty())
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, which is valid UTF-8 if the ids cover a whole text."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return encoded.withColumn("decoded", decode_ids("token_ids"))


def pack_token_ids(column: str) -> Column:
    """Pack token ids from a ``Tokenizer`` as little-endian uint32 values, the format training data loaders read."""

    @arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
        offsets = 4 * lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return to_binary_array(data, offsets).cast(pa.binary())

    return pack_ids(column)
