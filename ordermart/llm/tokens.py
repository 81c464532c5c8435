"""Tokenization with a public tokenizer, caching token ids per distinct word where the tokenizer allows it."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermart.llm.tasks import Words, offsets, concat_ranges, returning_memory

TOKEN_TYPE = np.dtype("<u4")

_SPACING_PROBE = " One,  two's\n\n3\tfour . five. "
_WORDS_PER_CALL = 256
_WORDS_PER_GATHER = 1 << 16


class Encoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    A tokenizer that discards whitespace and splits off punctuation gives a word the same ids in any context. For
    such tokenizers, the ids of up to ``remembered_words`` of the most frequent words are cached between calls. Other
    tokenizers are run on whole texts.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = 900_000):
        # Each task has one core, so tokenizer threads would only contend with each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        per_word_ids = [
            id_
            for word in _split(pa.array([_SPACING_PROBE])).values.tolist()
            for id_ in self._ids(word)
        ]
        self._by_word = per_word_ids == self._ids(_SPACING_PROBE)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                id_
                for token, id_ in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._limit = remembered_words
        self._words = pa.array([], pa.string())
        self._uses = np.zeros(0, np.int64)
        self._sizes = np.zeros(0, np.int64)
        self._tokens = np.zeros(0, TOKEN_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the token count of each text."""
        return (
            self._encode_words(_split(texts))
            if self._by_word
            else self._encode_texts(texts.fill_null(""))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._ids(text), TOKEN_TYPE) for text in texts.tolist()
        ]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        with returning_memory():
            encoded = words.values.dictionary_encode()
        with returning_memory():
            cache_indices = self._codes(encoded.dictionary)
            word_indices = encoded.indices.to_numpy()
            self._uses[cache_indices] += np.bincount(word_indices)
            starts = offsets(self._sizes)[cache_indices]
            sizes = self._sizes[cache_indices]

        chunks = np.array_split(
            word_indices, len(word_indices) // _WORDS_PER_GATHER + 1
        )
        tokens = np.concatenate(
            [
                self._tokens[concat_ranges(starts[chunk], sizes[chunk])]
                for chunk in chunks
            ]
        )
        if len(self._words) > self._limit:
            self._forget_rare_words()
        return tokens, np.diff(offsets(sizes[word_indices])[words.bounds])

    def _codes(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing."""
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_new = cache_indices < 0
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)

        parts = [(self._tokens, self._sizes)]
        for mask, encode in (
            (is_new & is_alpha, self._encode_joined),
            (is_new & ~is_alpha, self._encode_apart),
        ):
            new_words = distinct_words.filter(mask)
            cache_indices[mask] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            parts += [
                encode(new_words.slice(start, _WORDS_PER_CALL).tolist())
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            ]
        self._tokens, self._sizes = map(np.concatenate, zip(*parts))
        self._uses = np.pad(self._uses, (0, is_new.sum()))
        return cache_indices

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one string (2x faster). Fall back to word by word unless each has one end-of-word token."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        tokens = np.array(encoding.ids, TOKEN_TYPE)
        word_ends = np.flatnonzero(self._ends_word[tokens])
        return (
            (tokens, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else self._encode_apart(words)
        )

    def _encode_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return np.array(encoding.ids, TOKEN_TYPE), sizes

    def _forget_rare_words(self) -> None:
        target_size = self._limit * 3 // 4
        keep_indices = np.sort(np.argpartition(-self._uses, target_size)[:target_size])
        self._tokens = self._tokens[
            concat_ranges(offsets(self._sizes)[keep_indices], self._sizes[keep_indices])
        ]
        self._words, self._uses, self._sizes = (
            self._words.take(keep_indices),
            self._uses[keep_indices],
            self._sizes[keep_indices],
        )


def _split(texts: pa.Array) -> Words:
    """Split texts into words, also starting a new word at any period or comma that follows a lowercase letter."""
    texts = texts.fill_null("").take(np.arange(len(texts)))
    bounds = offsets(pc.binary_length(texts).to_numpy())
    content = np.frombuffer(texts.buffers()[2], np.uint8, bounds[-1])
    punct_offsets = (
        np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
    )
    punct_offsets = punct_offsets[
        (content[punct_offsets - 1] >= ord("a"))
        & (content[punct_offsets - 1] <= ord("z"))
    ]
    buffers = bounds + np.searchsorted(punct_offsets, bounds), np.insert(
        content, punct_offsets, ord(" ")
    )
    return Words(
        pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )
