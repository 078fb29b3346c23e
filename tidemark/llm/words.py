"""Vectorized word tokenization and shingling for batches of texts, using flat arrays."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each word's index in it, and words per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def distinct(self) -> np.ndarray:
        """Return the vocabulary as Python strings."""
        return self.vocabulary.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text produces no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def hash_strings(strings: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of the given runs."""
    ends = np.cumsum(lengths)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. On integers, several times faster than ``np.unique``'s hash table."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word code) pairs, sorted by text index."""
    pairs = sorted_distinct(text_indices << 32 | codes)
    return pairs >> 32, pairs & 0xFFFFFFFF


def build_shingle_sets(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    A text shorter than ``width`` words produces one shingle, or none if it has no words.
    """
    offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[run_indices(offsets[:-1], words.counts)] = hash_strings(words.distinct())[
        words.codes
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        shingles += padded[position : position + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    ends = offsets[:-1] + np.maximum(words.counts - width + 1, words.counts > 0)
    signed_hashes = shingles.view(np.int64)
    return [
        sorted_distinct(signed_hashes[start:end]) for start, end in zip(offsets, ends)
    ]
