"""Tests for word splitting and hashing against pure Python references."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from depotcast.llm.words import (
    hash_windows,
    hash_words,
    slices,
    split_words,
    words_to_binary_array,
)
from tests.llm.corpora import words_of

TEXTS = st.lists(
    st.none() | st.text("ab\0é\u00a0𝄞 \t\n\x0b\x1c", max_size=40), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced off", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words_to_binary_array(words).to_pylist()]
    assert [decoded[a:b] for a, b in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )


def test_word_hashes_use_every_byte_and_ignore_position():
    words = ["a" * n + suffix for n in range(100) for suffix in ("b", "c", "\0")]
    hashes = hash_words(split_words(pa.array([" ".join(words)]))).tolist()
    assert len(set(hashes)) == len(words)
    assert hash_words(split_words(pa.array(words[::-1]))).tolist() == hashes[::-1]


@settings(deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(words, width):
    hashes = hash_windows(
        hash_words(split_words(pa.array([" ".join(words)]))), width
    ).tolist()
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_slices_preserve_all_rows_without_splitting_long_texts():
    texts = ["a" * 10, None, "b" * 5000, "", *["c" * 300] * 20]
    batches = list(slices([pa.record_batch({"text": texts})], max_bytes=1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4
