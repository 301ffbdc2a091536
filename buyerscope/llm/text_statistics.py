"""Language-agnostic text statistics for distinguishing prose from low-quality content."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from buyerscope.llm.arrays import RaggedArray
from buyerscope.llm.words import Words, shingles

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "byte_entropy",
    "distinct_word_share",
    "top_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "symbol_word_share",
    "finished_line_share",
)


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_UPPER = _byte_class(string.ascii_uppercase)
_DIGIT = _byte_class(string.digits)
_PUNCTUATION = _byte_class(".,;:?'\"()-")
_SENTENCE_END = _byte_class('.!?"')
_SYMBOL = _byte_class(string.punctuation) & ~_PUNCTUATION


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text. Empty texts yield all zeros."""
    words = Words.between_blanks(texts)
    hashes, data = words.hashes(), words.texts.values
    n_words = hashes.sizes
    per_word = 1 / np.maximum(hashes.sizes, 1)

    byte_counts = np.array(
        [np.bincount(words.texts[row], minlength=256) for row in range(len(texts))]
    ).reshape(-1, 256)
    byte_shares = byte_counts / words.texts.sizes[:, None]

    distinct, counts = hashes.counted()
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, distinct.rows, counts)
    phrases = shingles(hashes, 3, keep_short=False)

    # Skip lines with no words, and fingerprint each remaining line by summing its word hashes.
    line_offsets = np.union1d(
        np.searchsorted(words.starts.values, np.flatnonzero(data == ord("\n"))),
        hashes.offsets,
    )
    line_hashes = RaggedArray(hashes.values, line_offsets).sum(hashes.values)
    lines = RaggedArray(line_hashes, np.searchsorted(line_offsets, hashes.offsets))
    per_line = 1 / np.maximum(lines.sizes, 1)

    columns = {
        "log_words": np.log1p(n_words),
        "log_word_bytes": np.log1p(
            hashes.sum(words.ends - words.starts.values) * per_word
        ),
        "log_line_words": np.log1p(n_words * per_line),
        "upper_share": byte_shares[:, _UPPER].sum(axis=1),
        "digit_share": byte_shares[:, _DIGIT].sum(axis=1),
        "punctuation_share": byte_shares[:, _PUNCTUATION].sum(axis=1),
        "symbol_share": byte_shares[:, _SYMBOL].sum(axis=1),
        "byte_entropy": -(
            byte_shares * np.log2(np.where(byte_counts, byte_shares, 1))
        ).sum(axis=1),
        "distinct_word_share": distinct.sizes * per_word,
        "top_word_share": np.maximum(top_counts - 1, 0) * per_word,
        "repeated_phrase_share": (phrases.sizes - phrases.counted()[0].sizes)
        * per_word,
        "repeated_line_share": (lines.sizes - lines.counted()[0].sizes) * per_line,
        "symbol_word_share": hashes.sum(
            _SYMBOL[data[words.starts.values]] | _SYMBOL[data[words.ends - 1]]
        )
        * per_word,
        "finished_line_share": lines.sum(
            _SENTENCE_END[data[words.ends[line_offsets[1:] - 1] - 1]]
        )
        * per_line,
    }
    return np.column_stack([columns[name] for name in STATISTICS])
