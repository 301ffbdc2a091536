"""Tests that byte-level tokenization and shingling match a pure Python reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerscope.llm.words import Words, chunk_texts, shingles

TEXT_FRAGMENTS = [
    "a",
    "b",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    "\x1c",
    "😀",
    "abcdefgh",
    "x" * 63,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingle_hashes_map_one_to_one_to_word_ngrams(texts):
    hashed = shingles(
        Words.between_blanks(pa.array(["cut off", *texts], pa.string())[1:]).hashes(),
        3,
        keep_short=True,
    )
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in tokenized
    ]
    assert hashed.sizes.tolist() == [len(row) for row in expected]
    flattened = [shingle for row in expected for shingle in row]
    assert (
        len(set(zip(flattened, hashed.values)))
        == len(set(flattened))
        == len(set(hashed.values))
    )
    assert hashed.counted()[0].sizes.tolist() == [len(set(row)) for row in expected]


def test_normalized_words_ignore_unicode_case_and_punctuation():
    hashes = Words.normalized(
        pa.array(["“Élan”—VITAL,\xa0no_1!", "élan vital no 1"])
    ).hashes()
    assert len(hashes[0]) == 4 and np.array_equal(hashes[0], hashes[1])


def test_chunking_preserves_text_boundaries_and_order():
    texts = pa.array(["a" * 900, None, "b" * 5_000, "", "c"])
    chunks = list(chunk_texts(texts, 1_000))
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts
    assert [len(chunk) for chunk in chunk_texts(texts[:0])] == [0]
