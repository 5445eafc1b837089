"""Tests for cross-parsing phrase counts and language identification."""

from hypothesis import given, settings
from hypothesis import strategies as st

from depotcast.llm.language import (
    CrossParser,
    TextLanes,
    identify_languages,
    build_suffix_automaton,
)
from tests.llm.corpora import TextGenerator, documents, table

SYLLABLES = {
    "north": "ka ro mi tu sel dan or e",
    "south": "ka ro mi lu ves don ar é",
    "east": "ша ко ми ту се да ор е",
}
LABELLED_SCHEMA = "text string, lang string"


def count_greedy_phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=50)
@given(
    st.text("abc", min_size=1, max_size=200),
    st.lists(
        st.tuples(st.text("abcd", max_size=30), st.integers(1, 90)),
        min_size=1,
        max_size=4,
    ),
)
def test_phrase_counts_match_greedy_parse_across_lanes(sample, repeats):
    sample, texts = sample.encode(), [
        (text * count).encode() for text, count in repeats
    ]
    phrase_counts = CrossParser(build_suffix_automaton(sample)).phrases(
        TextLanes(texts)
    )
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text, sample) for text in texts
    ]


def test_identifies_language_of_held_out_texts(spark):
    generators = {
        lang: TextGenerator(lang, syllables) for lang, syllables in SYLLABLES.items()
    }
    labelled = [
        (generator.prose(8), lang)
        for lang, generator in generators.items()
        for _ in range(40)
    ]
    labelled += [labelled[0]] * 300 + [
        (None, "west"),
        ("12", "west"),
        ("ka", None),
        ("q", "tiny"),
    ]
    held_out = [
        (generator.prose(3), lang)
        for lang, generator in generators.items()
        for _ in range(30)
    ]
    held_out.append(
        (generators["north"].prose(300) + generators["south"].prose(3000), "south")
    )
    texts, expected_langs = zip(*held_out)
    predictions_df = identify_languages(
        documents(spark, texts), table(spark, labelled, LABELLED_SCHEMA)
    )
    rows = predictions_df.orderBy("doc_id").collect()
    assert tuple(row.lang_pred for row in rows) == expected_langs
    assert all(0.5 < row.score <= 1 for row in rows)


def test_handles_non_alphabetic_texts_ties_and_duplicate_rows(spark):
    labelled_df = table(
        spark, [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 — €"),
        (4, "same"),
        (4, "same"),
        (None, "中"),
    ]
    predictions = identify_languages(documents(spark, rows), labelled_df).collect()
    assert [tuple(row[:3]) for row in predictions] == [
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *((doc_id, "a", 0.5) for doc_id in (4, 4, None)),
    ]


def test_empty_tables(spark):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    labelled_df = table(spark, [("ka", "north")], LABELLED_SCHEMA)
    assert (
        identify_languages(documents(spark, ["ka"]), empty_df).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), labelled_df).count() == 0
