"""Batch-encode texts to token ids, caching results so each distinct word is tokenized once."""

from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.words import TokenizedTexts, lengths_to_offsets, split_words

# Caching this many words with their token ids takes about 50 MB.
_REMEMBERED_WORDS = 2_000_000
_WORDS_PER_LINE = 64
_SEPARATOR = "^"
_PROBE = f" It's  a\ttest:\n\n12 Äpfel, {_SEPARATOR} (more) words. "
# A word of Latin-1 letters with an optional trailing full stop or comma.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


class CachingTokenizer:
    """A tokenizer that caches token ids per word, built from the contents of a tokenizer JSON file.

    Words are encoded individually only if the tokenizer ignores case and whitespace and never
    merges a word with the next word or trailing punctuation. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._separator_ids = self._ids(_SEPARATOR)
        parts = " ".join(_normalise_words(pa.array(_PROBE.split())).to_pylist()).split()
        per_word_ids = [token for part in parts for token in self._ids(part)]
        self._is_wordwise = (
            self._ids(_PROBE) == per_word_ids and len(self._separator_ids) == 1
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def __reduce__(self) -> tuple:
        return CachingTokenizer, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if self._is_wordwise:
            words = split_words(texts)
            parts = split_words(_normalise_words(words.vocabulary.cast(pa.string())))
            encoded = _concat_token_ids(
                words, _concat_token_ids(parts, self._encode_words(parts.vocabulary))
            )
        else:
            per_text_ids = [self._ids(text or "") for text in texts.to_pylist()]
            encoded = pa.array(per_text_ids, self._known_ids.type)
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. On overflow, evict the cache's newer half."""
        input_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._known_words) + np.arange(len(new_words))
        lines = batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_LINE)
        cached_words = pa.concat_arrays([self._known_words, new_words])
        cached_ids = pa.concat_arrays([self._known_ids, *map(self._encode_line, lines)])
        cache_size = (
            len(cached_words)
            if len(cached_words) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        self._known_words, self._known_ids = (
            cached_words[:cache_size],
            cached_ids[:cache_size],
        )
        return cached_ids.take(cache_indices)

    def _encode_line(self, words: Sequence[str]) -> pa.ListArray:
        """Encode several words in one tokenizer call, which is much cheaper than one call each.

        The separator's id marks word boundaries. Falls back to per-word calls if a word also
        contains that id.
        """
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), self.id_type)
        is_end = ids == self._separator_ids[0]
        ends = np.flatnonzero(is_end)
        if len(ends) != len(words):
            return pa.array([self._ids(word) for word in words], self._known_ids.type)
        offsets = np.append(0, ends - np.arange(len(words))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids[~is_end])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation, so variants are encoded once."""
    normalised = pc.utf8_lower(words)
    for punct in ".,":
        normalised = pc.replace_substring(normalised, punct, f" {punct}")
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalised, words)


def _concat_token_ids(words: TokenizedTexts, ids: pa.ListArray) -> pa.ListArray:
    """Return the token ids of each text, given the ids of each vocabulary word."""
    per_word_ids = ids.take(words.codes)
    offsets = per_word_ids.offsets.take(lengths_to_offsets(words.counts))
    return pa.ListArray.from_arrays(offsets, per_word_ids.values)
