"""Batch encoding of text into token ids, using a ``tokenizers`` file.

A byte-level tokenizer never merges across the start of a word or a following punctuation mark.
Texts are therefore split at these boundaries, and each distinct fragment is encoded only once. This
produces the same ids several times faster.
"""

import json
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_FRAGMENTS_PER_CALL = 128
_FRAGMENT_CACHE_SIZE = 1_000_000


def _byte_mask(*byte_values: int) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)


# Covers the UTF-8 lead byte of every Unicode whitespace character.
_WHITESPACE_LEAD_BYTES = _byte_mask(*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_VISIBLE_ASCII = _byte_mask(*range(0x21, 0x7F))
_ASCII_LETTER = _byte_mask(
    *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)
)


class Encoder:
    """A tokenizer that adds no special tokens and encodes any in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_fragment = _is_plain_byte_level(json.loads(tokenizer_json))
        # A byte-level token has one character for each byte it represents.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        if not self._by_fragment:
            return [np.array(ids, "<u4") for ids in self._encode_whole(texts)]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_start = _fragment_starts(data)
        is_start[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_start)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(fragment_offsets) - 1,
            [None, pa.py_buffer(fragment_offsets), pa.py_buffer(data)],
        ).dictionary_encode()
        encoded = self._look_up(fragments.dictionary).take(fragments.indices)
        ids = encoded.values.to_numpy().astype("<u4", copy=False)
        return np.split(
            ids,
            encoded.offsets.to_numpy()[
                np.searchsorted(fragment_offsets, text_offsets[1:-1])
            ],
        )

    def _look_up(self, fragments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct fragments, encoding any cache misses.

        The cache keeps the fragments seen first, which tend to be the most frequent.
        """
        cache_indices = (
            pc.index_in(fragments, self._known).fill_null(-1).to_numpy().copy()
        )
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays([self._known_ids, self._encode_fragments(misses)])
        if len(self._known) < _FRAGMENT_CACHE_SIZE:
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _encode_whole(self, texts: list[bytes]) -> Iterator[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        return (
            encode([text.decode()], add_special_tokens=False)[0].ids for text in texts
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.LargeListArray:
        """Encode fragments, concatenating them at guaranteed token boundaries to reduce calls."""
        data = b"".join(fragments.to_numpy(zero_copy_only=False))
        byte_offsets = np.cumsum(np.append(0, pc.binary_length(fragments).to_numpy()))
        is_split = ~_fragment_starts(data)[byte_offsets]
        is_split[::_FRAGMENTS_PER_CALL] = True
        chunks = [
            data[start:stop]
            for start, stop in pairwise(byte_offsets[is_split].tolist())
        ]
        ids = np.fromiter(chain.from_iterable(self._encode_whole(chunks)), np.uint32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), byte_offsets, "right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _fragment_starts(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where a byte-level tokenizer splits regardless of context."""
    byte_values = np.frombuffer(data, np.uint8)
    prev_bytes = byte_values[:-2]
    current_bytes = byte_values[1:-1]
    next_bytes = byte_values[2:]
    spaces = np.flatnonzero(current_bytes == ord(" "))
    newlines = np.flatnonzero(current_bytes == ord("\n"))
    punctuation = np.flatnonzero(
        (current_bytes == ord(".")) | (current_bytes == ord(","))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[spaces + 1] = ~_WHITESPACE_LEAD_BYTES[next_bytes[spaces]]
    is_start[newlines + 1] = _VISIBLE_ASCII[prev_bytes[newlines]]
    is_start[punctuation + 1] = _ASCII_LETTER[prev_bytes[punctuation]]
    return is_start
