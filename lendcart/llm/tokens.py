"""Encode texts as token ids using a byte-level BPE file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lendcart.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from lendcart.llm.text import is_any_of, to_utf8_buffers

# UTF-8 lead bytes of control characters and of all Unicode whitespace.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
LETTERS = string.ascii_letters.encode()
PUNCTUATION = string.punctuation.encode()

WORDS_PER_CALL = 1024

# An encoder clears its word cache once it exceeds this size (about half a million words).
MAX_KNOWN_BYTES = 10 << 20


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "Give a tokenizer file, or set TOKENIZER_DIR to the folder of one."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(tokenizer_file: str) -> str:
    """Read the tokenizer JSON. It is serialized with the tasks, so executors need no local copy."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


class WordwiseEncoder:
    """Encoder that matches the tokenizer's output but caches the token ids of each distinct word.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenation of
    its words' ids. Special token strings inside a text are encoded as ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        uses_byte_level_regex = (
            isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        )
        if (
            not uses_byte_level_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError("Expected a byte-level BPE that leaves the text as it is.")
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._token_bytes = np.fromiter(map(len, tokens), np.int32)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and the offsets that delimit each text. Nulls count as empty."""
        words, text_offsets = _pretokenize(texts)
        cache_idx = self._numbers(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_idx]
        sizes = self._offsets[cache_idx + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[text_offsets],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def _numbers(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, tokenizing and caching any misses."""
        if self._known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        input_idx = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words.slice(start, WORDS_PER_CALL).cast(pa.large_string())
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch.to_numpy(False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_arrays.append(np.array(encoding.ids, "<u4"))
        n_cached_ids, self._ids = len(self._ids), np.concatenate(id_arrays)
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[self._ids[n_cached_ids:]]),
            to_utf8_buffers(words)[1][1:],
        )
        self._offsets = np.append(self._offsets, n_cached_ids + ends)
        self._known = pa.concat_arrays([self._known, words])


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded words and return them with each text's word offset.

    Splits only where the tokenizer is guaranteed to: before a space that precedes a word, on both
    sides of a line feed that precedes a word, and between a letter and punctuation.
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    precedes_word = ~(is_boundary[1:-1] | is_any_of(data[1:], WHITESPACE_LEAD_BYTES))
    line_feed_mask = (data[:-1] == ord("\n")) & precedes_word
    is_boundary[:-2] |= line_feed_mask | (data[:-1] == ord(" ")) & precedes_word
    is_boundary[1:-1] |= line_feed_mask | is_any_of(data[:-1], LETTERS) & is_any_of(
        data[1:], PUNCTUATION
    )
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )
