"""Encode text with a ``tokenizers`` vocabulary, caching the token ids of repeated words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODE_BATCH_SIZE = 256
_MAX_CACHE_BYTES = 40 * 2**20
_EMPTY_BYTES = pa.scalar(b"", pa.large_binary())
_PUNCTUATION = ".,;:!?#$%&*"
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PLAIN_STEM_PATTERN = f"^[{_LETTERS}]+$"
_PROBE_TEXT = " One two.\n\tTHREE,  4 it'll\r\nÉté!? (x). a;b ! Unheard-of### "

EncodeFn = Callable[[pa.Array], pa.Array]


class Encoder:
    """Encodes text as little-endian 32-bit token ids.

    If a tokenizer drops whitespace, folds case and splits on punctuation, text can be encoded word
    by word, with ``Word,`` treated as ``word`` and a comma. The ids of these parts are cached,
    which is several times faster. A probe text detects whether the tokenizer behaves this way;
    if it does not, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._parts = _CachedEncoder(self._new_parts)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                _PROBE_TEXT,
                *added_tokens,
                *(f"{token.upper()}." for token in added_tokens),
            ]
        )
        self.is_by_words = self._by_words(probe).equals(_ids(self._tokenizer, probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text in a string or binary array."""
        return (
            self._by_words(texts) if self.is_by_words else _ids(self._tokenizer, texts)
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        offsets = words.offsets
        dict_encoded = pc.dictionary_encode(words.values)
        del words
        ids = self._by_parts(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, ids), _EMPTY_BYTES)

    def _by_parts(self, words: pa.Array) -> pa.Array:
        stems = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alphabetic = pc.match_substring_regex(stems, _PLAIN_STEM_PATTERN)
        prefixes = pc.if_else(is_alphabetic, pc.ascii_lower(stems), words)
        suffixes = pc.if_else(
            is_alphabetic,
            pc.utf8_ltrim(pc.if_else(is_alphabetic, words, ""), _LETTERS),
            "",
        )
        ids = self._parts(pa.concat_arrays([prefixes, suffixes]))
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], _EMPTY_BYTES
        )

    def _new_parts(self, parts: pa.Array) -> pa.Array:
        """Encode uncached parts. Lowercase ASCII words skip normalization and pre-tokenization."""
        is_normalized = pc.match_substring_regex(parts, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        normalized_parts = parts.filter(is_normalized)
        raw_parts = parts.filter(~is_normalized)
        ids = pa.concat_arrays(
            [_ids(self._bare_model, normalized_parts), _ids(self._tokenizer, raw_parts)]
        )
        return ids.take(np.argsort(np.argsort(~is_normalized, kind="stable")))


def _ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = (
            texts[start : start + _ENCODE_BATCH_SIZE]
            .cast(pa.large_binary())
            .to_pylist()
        )
        decoded = [text.decode(errors="replace") for text in batch]
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False):
            ids.extend(encoding.ids)
            offsets.append(len(ids))
    buffers = [
        None,
        pa.py_buffer(np.array(offsets) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(np.array(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


class _CachedEncoder:
    """Memoizes an encoding function so that it runs only on cache misses."""

    def __init__(self, encode_fn: EncodeFn):
        self._encode = encode_fn
        self._known = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, strings: pa.Array) -> pa.Array:
        # Put cached strings first so they keep their dictionary indices and new ones are appended.
        num_cached = len(self._known)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._known, strings]))
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:])]
        )
        # Evict the newest entries, since the strings seen first tend to be the most frequent.
        self._known, self._ids = dict_encoded.dictionary, ids
        while self._known.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            num_retained = len(self._ids) * 3 // 4
            self._known, self._ids = (
                self._known[:num_retained],
                self._ids[:num_retained],
            )
        return ids.take(dict_encoded.indices[num_cached:])
