"""Tests for pairwise document quality ranking and quantile-based filtering."""

import numpy as np
import pytest

from depotcast.llm.logistic import minimise_logistic_loss, sigmoid
from depotcast.llm.quality import (
    drop_low_quality_documents,
    rank_by_preferences,
    score_quality,
)
from tests.llm.corpora import TextGenerator, documents, table, to_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words).upper().replace(" ", "!! "),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator(8)
    texts = [generator.prose(generator.randint(2, 30)) for _ in range(399)] + [
        generator.prose(5000)
    ]
    for doc_id in range(0, 400, 5):
        texts[doc_id] = TEXT_CORRUPTIONS[doc_id % 4](texts[doc_id].split())
    return texts, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(400)]


def test_pairwise_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(len(differences)) < sigmoid(differences @ true_weights)
    oriented_diffs = np.where(first_wins[:, None], differences, -differences)
    assert minimise_logistic_loss(oriented_diffs, 1e-6) == pytest.approx(
        true_weights, abs=0.08
    )


def test_unlabelled_documents_are_classified_and_filtered_consistently(spark, corpus):
    texts, labels = corpus
    source_df = documents(spark, texts)
    labels_df = table(spark, labels[:150], LABELS_SCHEMA)
    scored_rows = score_quality(source_df, labels_df, max_labels=100).collect()
    assert sorted((row.doc_id, row.predicted) for row in scored_rows) == labels
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    filtered_df = drop_low_quality_documents(source_df, labels_df)
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        source_df.filter("doc_id % 5 > 0").collect()
    )


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_rejects_requested_fraction(spark, corpus, share):
    texts, labels = corpus
    labels_df = table(spark, labels, LABELS_SCHEMA)
    scored_df = score_quality(documents(spark, texts), labels_df, reject_share=share)
    assert scored_df.filter("predicted = 0").count() == share * len(texts)


def test_ranks_documents_from_preferences_only(spark, corpus):
    texts, labels = corpus
    pairs = [(doc_id + 1, doc_id) for doc_id in range(0, 150, 5)] + [
        (1, 0),
        (None, 3),
        (999, 3),
    ]
    preferences_df = table(spark, pairs, "better_id long, worse_id long")
    ranked_df = rank_by_preferences(
        documents(spark, texts), preferences_df, reject_share=0.2
    )
    assert sorted((row.doc_id, row.predicted) for row in ranked_df.collect()) == labels


def test_handles_nulls_duplicates_and_conflicting_labels(spark, corpus):
    texts, labels = corpus
    rows = [
        *texts[:60],
        (100, None),
        (101, ""),
        (None, texts[1]),
        *[(0, texts[0])] * 30,
    ]
    labels = [*labels[:60], *labels[:9], (None, 1), (100, None), (7, 0), (999, 0)]
    scored_rows = score_quality(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA)
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows) and len(set(scored_rows)) == len(by_id)
    assert by_id[100].score == by_id[101].score and 0 <= by_id[100].score <= 1
    assert (by_id[None].predicted, by_id[7].predicted, by_id[0].predicted) == (1, 1, 0)


def test_accepts_all_documents_when_no_preference_pairs_exist(spark):
    for labels in ([], [(0, 1)], [(0, 0)]):
        scored_df = score_quality(
            documents(spark, ["a", None]), table(spark, labels, LABELS_SCHEMA)
        )
        assert to_sorted_tuples(scored_df.collect()) == [(0, 0.7, 1), (1, 0.7, 1)]
    assert (
        score_quality(
            documents(spark, []), table(spark, [(0, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )
