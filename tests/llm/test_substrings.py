"""Tests that recompression-based substring deduplication matches a brute-force window scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depotcast.llm.recompression import find_anchors
from depotcast.llm.substrings import remove_repeated_passages
from depotcast.llm.words import splitmix64_mix
from tests.llm.corpora import TextGenerator, documents, to_sorted_tuples, words_of

RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 6)), max_size=12
)


def brute_force_deduplicate(texts, width):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text, sorted(removed)


@settings(deadline=None, max_examples=300)
@given(RUNS, RUNS, RUNS, st.integers(1, 24), st.integers(0, 1000))
def test_equal_windows_share_anchor_key_with_distinct_occurrences(
    passage, left, right, width, seed
):
    parts = (passage, left, passage, right, passage)
    words = [
        word + seed
        for runs in parts
        for pattern, count in runs
        for word in pattern * count
    ]
    anchor_keys, occurrences = find_anchors(
        splitmix64_mix(np.array(words, np.uint64)), width
    )
    seen = {}
    for start, (key, occurrence) in enumerate(zip(anchor_keys, occurrences)):
        first_key, seen_occurrences = seen.setdefault(
            tuple(words[start : start + width]), (key, set())
        )
        assert key == first_key and occurrence not in seen_occurrences
        seen_occurrences.add(occurrence)


def test_anchors_are_shared_by_multiple_windows():
    _, occurrences = find_anchors(
        splitmix64_mix(np.arange(20_000, dtype=np.uint64)), 20
    )
    assert len(set(occurrences)) < len(occurrences) / 4


def test_anchors_are_independent_of_chunk_boundaries(monkeypatch):
    words = splitmix64_mix(
        np.random.default_rng(0).integers(0, 5, 3000).astype(np.uint64)
    )
    unchunked_keys = find_anchors(words, 20)[0]
    monkeypatch.setattr("depotcast.llm.recompression._STRETCH_WINDOWS", 37)
    assert np.array_equal(find_anchors(words, 20)[0], unchunked_keys)


@pytest.mark.parametrize(
    "width, bucket_entries", [(20, 500_000), (20, 300), (3, 2000), (1, 2000)]
)
def test_removed_words_match_brute_force(spark, width, bucket_entries):
    generator = TextGenerator(7)
    passages = [generator.text(length) for length in (19, 20, 21, 35, 80)]
    texts = [
        None,
        "",
        "a b",
        "la " * 20,
        "la " * 500,
        "la di da " * 40,
        "La " + "la " * 19,
    ]
    for _ in range(120):
        parts = [
            generator.text(generator.randint(0, 30)),
            generator.choice(passages),
            generator.text(5),
        ]
        texts.append(
            generator.choice([" ", "\n\t"]).join(parts * generator.choice([1, 1, 2]))
        )
    long_text = generator.text(30_000)
    texts += [long_text, generator.edited(long_text, 900), *[texts[20]] * 100]
    rows = remove_repeated_passages(
        documents(spark, texts), width, bucket_entries
    ).collect()
    expanded_rows = [
        (*row[:4], [i for a, b in row.removed for i in range(a, b)]) for row in rows
    ]
    assert sorted(expanded_rows) == list(brute_force_deduplicate(texts, width))


def test_duplicate_rows_tie_and_null_ids_sort_last(spark):
    rows = [(None, "a b c"), (9, "a b c"), (9, "a b c"), (-4, "d e f"), (2, "d e f g")]
    rows += [(5, "h i j k"), (5, "h i j l")]
    result_df = remove_repeated_passages(documents(spark, rows), width=3).select(
        "doc_id", "n_removed"
    )
    expected = [(None, 3), (9, 0), (9, 0), (-4, 0), (2, 3), (5, 0), (5, 3)]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_words(spark, texts):
    assert remove_repeated_passages(documents(spark, texts)).count() == len(texts)
