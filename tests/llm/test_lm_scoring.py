"""Tests for GRU language model normalisation, training and document scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from depotcast.llm.gru import END, ModelShape, Weights, ForwardPass, log_likelihoods
from depotcast.llm.lm_scoring import Training, score_documents
from depotcast.llm.words import lengths_to_offsets
from tests.llm.corpora import TextGenerator, ascii_lower, documents, words_of

SHAPE = ModelShape(embedding=3, hidden=4, classes=3, class_size=2)


@pytest.fixture
def weights():
    return Weights(
        SHAPE, np.random.default_rng(0).normal(0, 0.7, len(Weights(SHAPE).flat))
    )


def reference_score(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(SHAPE.hidden), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(
            weights.from_input @ np.append(weights.embedding[previous], 1), 3
        )
        hidden_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            (previous != END) / (1 + np.exp(-2 * (input_proj[n] + hidden_proj[n])))
            for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(symbol, SHAPE.class_size)
        total += log_softmax(weights.to_class @ np.append(state, 1))[class_id]
        total += log_softmax(weights.to_symbol[class_id] @ np.append(state, 1))[
            index_in_class
        ]
    return total


def test_state_is_carried_across_windows_but_not_documents(weights):
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, 6, n), END] for n in (0, 4500, *rng.integers(0, 40, 300))
    ]
    stream = np.concatenate(texts).astype(np.uint16)
    offsets = lengths_to_offsets(list(map(len, texts)))
    expected = [reference_score(weights, text) for text in texts]
    assert log_likelihoods(weights, stream, offsets) == pytest.approx(expected)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 6, (8, 5))
    state = rng.normal(0, 0.5, (SHAPE.hidden, 5))

    def forward(params):
        return ForwardPass(Weights(SHAPE, params), state, symbols[:-1], symbols[1:])

    def loss(params):
        return -forward(params).log_probabilities().sum()

    gradients = Weights(SHAPE, np.zeros_like(weights.flat))
    forward(weights.flat).gradient(gradients)
    perturbations = 1e-6 * np.eye(len(weights.flat))
    expected = [
        (loss(weights.flat + delta) - loss(weights.flat - delta)) / 2e-6
        for delta in perturbations
    ]
    assert gradients.flat == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("max_shared_words", [0, 40, 262_144])
def test_counts_cover_all_training_rows(spark, max_shared_words):
    generator = TextGenerator(10)
    rows = [(n, generator.prose(generator.randint(1, 9))) for n in range(60)]
    rows += [
        (60, None),
        (61, ""),
        (62, "É é " + "x" * 99),
        (63, "x" * 99),
        rows[1],
        (None, "ka"),
    ]
    tokens = [[*words_of(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        t for (n, _), doc_tokens in zip(rows, tokens) if n and n % 3 for t in doc_tokens
    )
    total = counts.total()
    scored_rows = score_documents(
        documents(spark, rows), col("doc_id") % 3 > 0, max_shared_words=max_shared_words
    ).collect()
    assert len(scored_rows) == len(rows)
    by_id = {row.doc_id: row for row in scored_rows}
    for (doc_id, _), doc_tokens in zip(rows, tokens):
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        in_vocab_count = sum(token in counts for token in doc_tokens)
        assert by_id[doc_id][1:5] == (
            len(doc_tokens),
            in_vocab_count,
            total,
            pytest.approx(unigram_score),
        )
        assert -math.inf < by_id[doc_id].score < 0


@pytest.mark.parametrize(
    "warm_up_tokens", [2_000_000, 2000], ids=["one task", "averaged"]
)
def test_held_out_score_exceeds_unigram_baseline_and_shuffled_text(
    spark, warm_up_tokens
):
    generator = TextGenerator(11)

    def generate_clause():
        """Return four words where the last depends on the first but not on the middle two."""
        topic = generator.randrange(4)
        return f"open{topic} {generator.choice('abc')} {generator.choice('de')} close{topic}"

    texts = [" ".join(generate_clause() for _ in range(50)) for _ in range(300)]
    texts.append(" ".join(generator.sample(texts[0].split(), 200)))
    scored_df = score_documents(
        documents(spark, texts),
        col("doc_id").between(1, 299),
        training=Training(warm_up_tokens=warm_up_tokens),
    )
    held_out, shuffled = (
        scored_df.filter("doc_id in (0, 300)").orderBy("doc_id").collect()
    )
    optimal_score, memoryless_score = (
        50 * math.log10(1 / choices) for choices in (24, 96)
    )
    assert (
        held_out.base_score < memoryless_score + 10 < held_out.score < optimal_score + 2
    )
    assert shuffled.score < shuffled.base_score == pytest.approx(held_out.base_score)


def test_word_probabilities_are_normalised_within_each_symbol(spark, monkeypatch):
    shape = ModelShape(embedding=2, hidden=2, classes=2, class_size=4)
    # All-zero weights give a uniform distribution over the eight symbols.
    monkeypatch.setattr("depotcast.llm.lm_scoring._fit", lambda *_: Weights(shape).flat)
    train_text = "a a a a b b b b c c c c kat kat kan kam mit mir mis so. to. go. x yy"
    words = [*set(train_text.split()), "kaunseen", "miunseen", "unseen.", "unseen"]
    scored_df = score_documents(
        documents(spark, [train_text, *words]), col("doc_id") == 0, shape
    )
    total = sum(10**row.score for row in scored_df.collect() if row.doc_id)
    assert total == pytest.approx(7 / 8 * 1 / 8)


def test_handles_empty_training_set_and_empty_input(spark):
    row = score_documents(documents(spark, ["a b"]), lit(False)).first()
    assert row[1:5] == (3, 0, 0, 0.0) and row.score < 0
    assert score_documents(documents(spark, [])).count() == 0
