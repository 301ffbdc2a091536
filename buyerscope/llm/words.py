"""Tokenize and shingle a text column directly on its UTF-8 bytes, without creating a Python string per word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buyerscope.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    sizes_to_offsets,
    slice_by_budget,
    concat_ranges,
    mix64,
)

# Lookup tables marking which byte values are part of a word.
_NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def chunk_texts(texts: pa.Array, chunk_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, keeping memory usage independent of Spark's batch size."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    # Add a fixed per-row overhead, since empty texts also use memory.
    return (texts[chunk] for chunk in slice_by_budget(sizes + 256, chunk_bytes))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Words are byte ranges into ``texts.values``, where each text has a trailing space."""

    texts: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._find(texts, _NOT_BLANK)

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercase runs of Unicode letters and digits."""
        return cls._find(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "),
            _ALPHANUMERIC,
        )

    @classmethod
    def _find(cls, texts: pa.Array, word_byte_table: bytes) -> Words:
        padded = RaggedArray.from_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        is_word_byte = np.frombuffer(
            padded.values.tobytes().translate(word_byte_table), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            padded, RaggedArray(starts, np.searchsorted(starts, padded.offsets)), ends
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        data = self.texts.values.tobytes() + bytes(8)
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        starts = self.starts.values
        lengths = self.ends - self.starts.values

        def update_hash(
            state: np.ndarray, indices: np.ndarray | slice, offset: int
        ) -> np.ndarray:
            byte_mask = _LOW_BYTES[np.minimum(lengths[indices] - offset, 8)]
            return mix64(state ^ (uint64_view[starts[indices] + offset] & byte_mask))

        hashes = update_hash(lengths.astype(np.uint64) * GOLDEN_GAMMA, slice(None), 0)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = update_hash(hashes[pending], pending, offset)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = int.from_bytes(
                hashlib.blake2b(data[starts[i] : self.ends[i]], digest_size=8).digest()
            )
        return RaggedArray(hashes, self.starts.offsets)


def shingles(words: RaggedArray, width: int, *, keep_short: bool) -> RaggedArray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words, in text order.

    A text with at least one but fewer than ``width`` words yields a single shingle if ``keep_short``, otherwise none.
    """
    sizes = words.sizes
    offsets = sizes_to_offsets(sizes + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], sizes)] = words.values
    combined = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        combined *= GOLDEN_GAMMA
        combined += padded[shift : shift + len(combined)]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, int(keep_short)))
    return RaggedArray(
        mix64(combined[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)
    )
