"""Batch tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from loantrail.llm.documents import get_bytes_and_offsets, concat_ranges
from loantrail.llm.workers import release_memory

_BYTES_PER_BATCH = 16 << 20
_WORDS_PER_CALL = 512


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SEPARATOR = _build_byte_mask(b" \n")
_MAY_END_SPACE = _build_byte_mask(
    chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()
)
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")


class Encoder:
    """A tokenizer wrapper that adds no special tokens and treats any in the input as plain text."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = None
        if _is_plain_byte_level(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Texts must not be null."""
        if self._token_bytes is None:
            for text in texts.to_pylist():
                yield np.array(
                    self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
                )
            return
        batch_ids = get_bytes_and_offsets(texts)[1][:-1] // _BYTES_PER_BATCH
        for start, end in pairwise(
            np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
        ):
            release_memory()
            yield from self._encode_by_word(texts[start:end])

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        words = words.dictionary_encode()
        release_memory()

        token_ids, token_offsets = self._encode_words(words.dictionary)
        token_counts = np.diff(token_offsets)
        word_indices = words.indices.to_numpy()
        for start, end in pairwise(np.searchsorted(word_offsets, text_offsets)):
            yield token_ids[
                concat_ranges(
                    token_offsets[word_indices[start:end]],
                    token_counts[word_indices[start:end]],
                )
            ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets delimiting each word."""
        encode = self._tokenizer.encode_batch_fast
        encoded_batches = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batched(words.to_pylist(), _WORDS_PER_CALL)
        )
        token_ids = np.fromiter(chain.from_iterable(encoded_batches), "<u4")
        token_ends = np.cumsum(self._token_bytes[token_ids])
        return token_ids, np.searchsorted(
            token_ends, get_bytes_and_offsets(words)[1], side="right"
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets at which the byte-level pre-tokenizer splits regardless of context."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_SEPARATOR[next_bytes] & ~_MAY_END_SPACE[prev_bytes]
    is_boundary[1:-1] |= _IS_PUNCTUATION[next_bytes] & _IS_LETTER[prev_bytes]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check whether words are encoded independently and each token character is one input byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
