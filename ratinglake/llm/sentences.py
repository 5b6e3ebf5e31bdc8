"""Sentence and word segmentation for a batch of texts, with cue (word and stem) feature extraction."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratinglake.llm.documents import WHITE_SPACE
from ratinglake.llm.noisy_or import Bags
from ratinglake.llm.ragged import (
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
    texts_to_bytes,
)

# A word's cues are the word itself and its prefixes of these lengths, which also match its inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)

_BYTES = np.arange(256)
_IS_WORD_BYTE = np.isin(_BYTES, list((ascii_letters + digits).encode())) | (
    _BYTES >= 0x80
)
_IS_SPACE = np.isin(_BYTES, list(WHITE_SPACE.encode()))
_IS_TERMINATOR = np.isin(_BYTES, list(b".!?"))
# Non-ASCII punctuation and spaces, which byte-level splitting leaves attached to words.
_MULTIBYTE_PUNCTUATION = " ¡«·»¿–—‘’‚“”„…‹›、。！，？"


class Sentences:
    """A batch of texts split into sentences at line breaks and at ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self._offsets = data, offsets = texts_to_bytes(texts)
        self._words = split_words(data, offsets, _IS_WORD_BYTE[data])
        terminator_ends = np.flatnonzero(_IS_TERMINATOR[data[:-1]]) + 1
        boundaries = (
            offsets,
            terminator_ends[_IS_SPACE[data[terminator_ends]]],
            np.flatnonzero(data == ord("\n")),
        )
        self._bounds = sorted_distinct(np.concatenate(boundaries))

    def cues_by_text(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct cues, and the distinct (cue, text) pairs as two parallel index arrays."""
        cues = self._vocabulary_cues().dictionary_encode()
        text_ids, codes = self._holders(
            cues.indices,
            len(cues.dictionary),
            offsets_to_parent_indices(self._words.offsets),
        )
        return cues.dictionary, codes, text_ids

    def as_bags(self, cues: Sequence[str]) -> tuple[Bags, np.ndarray]:
        """Return each text as a bag of its sentences that contain any of ``cues``, plus those sentences' indices."""
        cue_codes = pc.index_in(self._vocabulary_cues(), pa.array(cues, pa.string()))
        word_to_sentence = offsets_to_parent_indices(
            np.searchsorted(self._words.first_bytes, self._bounds)
        )
        parent_ids, features = self._holders(cue_codes, len(cues), word_to_sentence)
        sentence_ids, instances = np.unique(parent_ids, return_inverse=True)
        return (
            Bags(
                features,
                instances,
                self._texts_of(sentence_ids),
                len(self._offsets) - 1,
            ),
            sentence_ids,
        )

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's start and end offsets within its text, in code points.

        Surrounding whitespace is excluded. Each sentence must contain at least one word.
        """
        non_space = np.flatnonzero(~_IS_SPACE[self._data])
        starts = non_space[np.searchsorted(non_space, self._bounds[sentence_ids])]
        ends = (
            non_space[np.searchsorted(non_space, self._bounds[sentence_ids + 1]) - 1]
            + 1
        )
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self._offsets[self._texts_of(sentence_ids)], starts, ends)
        )
        return starts - text_starts, ends - text_starts

    def _texts_of(self, sentence_ids: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._offsets, self._bounds[sentence_ids], side="right") - 1
        )

    def _vocabulary_cues(self) -> pa.Array:
        """Return the vocabulary words followed by their stems for each length, with null where a word is too short."""
        words = pc.utf8_trim(
            pc.utf8_lower(self._words.vocabulary.cast(pa.string())),
            _MULTIBYTE_PUNCTUATION,
        )
        lengths = pc.utf8_length(words)
        cues = [words]
        for length in STEM_LENGTHS:
            wildcards = pc.if_else(
                pc.greater_equal(lengths, length), "*", pa.scalar(None, pa.string())
            )
            cues.append(
                pc.binary_join_element_wise(
                    pc.utf8_slice_codeunits(words, 0, length), wildcards, ""
                )
            )
        return pa.concat_arrays(cues)

    def _holders(
        self, codes: pa.Array, n_codes: int, word_to_parent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (parent text or sentence, cue code) pairs over all words, skipping null codes."""
        pairs = []
        for vocab_codes in (
            codes.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
        ):
            cue_codes = vocab_codes[self._words.codes]
            pairs.append(
                word_to_parent[cue_codes >= 0] * n_codes + cue_codes[cue_codes >= 0]
            )
        parent_ids, codes = np.divmod(
            sorted_distinct(np.concatenate(pairs)), max(n_codes, 1)
        )
        return parent_ids, codes.astype(np.int32)
