"""Text encoding with a ``tokenizers`` vocabulary and a per-word token cache.

Tokenizers that split on whitespace and punctuation before merging give a word the same ids
regardless of context. Texts are therefore split at those boundaries, only uncached words are
tokenized, and each text's ids are gathered from the cache. The result is identical to encoding the
text in a single call.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seatledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_python_strings,
    concat_ranges,
    to_utf8_bytes,
)

BATCH_BYTES = 4 << 20
_MAX_KNOWN_BYTES = 12 << 20
_WORDS_PER_CALL = 2048
_PROBE_TEXT = "It's 12.5, or  café é!\n\nTwo lines;\tA.B. \u00a0 Σ, x... (y)?\r\n end "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, with an optional end-of-document token id."""

    path: str
    end_id: int | None = None

    @classmethod
    def named(cls, file_name: str, end_id: int | None = None) -> "Vocabulary":
        """Resolve ``file_name`` against the ``TOKENIZER_DIR`` environment variable."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], file_name), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids, followed by ``end_id`` if set, as a ragged array.

        Null text is treated as empty.
        """
        encoder = _get_encoder(self.path, False)
        tokens = encoder.locate(texts)
        ids = encoder.ids.take(tokens.entries)
        offsets = tokens.bounds
        if self.end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def token_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ragged array of token (start, end) code point offsets in the concatenated texts."""
        encoder = _get_encoder(self.path, True)
        tokens = encoder.locate(texts)
        word_starts = lengths_to_offsets(np.asarray(pc.utf8_length(tokens.words)))[
            :-1
        ].astype(np.int32)
        spans = encoder.spans.take(tokens.entries, axis=0)
        spans += np.repeat(word_starts, tokens.per_word)[:, None]
        return spans, tokens.bounds


class _Tokens(NamedTuple):
    words: pa.Array
    per_word: np.ndarray
    entries: np.ndarray
    bounds: np.ndarray


def _byte_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark word boundaries: whitespace after a visible character, or punctuation after a letter."""
    visible = (data > 0x20) & (data < 0x7F)
    visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = visible[:-1] & _byte_mask(data[1:], " \n")
    starts[1:-1] |= _byte_mask(data[:-1], ascii_letters) & _byte_mask(
        data[1:], ".,;:!?"
    )
    return starts


class _CachingWordEncoder:
    """A tokenizer wrapper that caches tokens per word and evicts entries when the cache is full."""

    def __init__(self, path: str, with_spans: bool):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._with_spans = with_spans
        self._known = pa.array([], pa.string())
        self._bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, "<u4")
        self.spans = np.zeros((0, 2), np.int32)
        # Fall back to whole-text encoding if the probe shows context dependence across words.
        self._by_words = True
        token_indices = self.locate(pa.array([_PROBE_TEXT])).entries
        expected = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False)
        self._by_words = self.ids[token_indices].tolist() == expected.ids

    def locate(self, texts: pa.Array) -> _Tokens:
        """Return each token's index into ``ids`` and ``spans``, valid until the next call."""
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(to_python_strings(texts))
        data, text_offsets = to_utf8_bytes(texts)
        starts = _word_starts(data) if self._by_words else np.zeros(len(data) + 1, bool)
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = to_binary_array(data, word_offsets).view(pa.string())
        cache_indices = self._number(words)
        token_starts = self._bounds.take(cache_indices)
        token_counts = self._bounds[1:].take(cache_indices) - token_starts
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return _Tokens(
            words, token_counts, concat_ranges(token_starts, token_counts), offsets
        )

    def _number(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any words not yet cached."""
        if self._known.nbytes > _MAX_KNOWN_BYTES:
            self._forget_after(len(self._known) // 2)
        distinct = words.dictionary_encode()
        dictionary_indices = np.asarray(
            pc.fill_null(pc.index_in(self._known, distinct.dictionary), -1)
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct.dictionary.take(misses))
        return cache_indices.take(np.asarray(distinct.indices))

    def _forget_after(self, num_words: int) -> None:
        """Truncate the cache to its earliest words, which tend to include the most frequent ones."""
        self._known, self._bounds = (
            self._known[:num_words],
            self._bounds[: num_words + 1],
        )
        self.ids, self.spans = (
            self.ids[: self._bounds[-1]],
            self.spans[: self._bounds[-1]],
        )

    def _learn(self, words: pa.Array) -> None:
        ids = [self.ids]
        spans = [self.spans]
        counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, "<u4"))
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
            )
            if self._with_spans:
                spans.append(np.array(encoded.offsets, np.int32).reshape(-1, 2))
        self.ids, self.spans = np.concatenate(ids), np.concatenate(spans)
        self._bounds = np.append(
            self._bounds, self._bounds[-1] + np.concatenate(counts).cumsum()
        )
        self._known = pa.concat_arrays([self._known, words])


@lru_cache(maxsize=1)
def _get_encoder(path: str, with_spans: bool) -> _CachingWordEncoder:
    """Return the Python worker's cached encoder, which is reused across its tasks."""
    return _CachingWordEncoder(path, with_spans)
