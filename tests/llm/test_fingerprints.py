"""Tests for Order MinHash correctness and its sensitivity to edits, order and repetition."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from depotcast.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    order_minhash,
)
from tests.llm.corpora import (
    TextGenerator,
    documents,
    table,
    to_sorted_tuples,
    words_of,
)


def chained_hash(*parts):
    """Compute Spark's xxhash64 of several values as an unsigned integer."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def reference_fingerprint(text, kmer_words, tuple_size, orders):
    words = [word.encode() for word in words_of(text)]
    kmers = [chained_hash(*words[i::-1][:kmer_words]) for i in range(len(words))]
    kmer_counts, ring_positions = Counter(), []
    for kmer in (kmer >> 30 << 30 for kmer in kmers):
        occurrence_hash = chained_hash(
            kmer.to_bytes(8, "little"), kmer_counts[kmer].to_bytes(4, "little")
        )
        ring_positions.append(occurrence_hash >> 30 << 30)
        kmer_counts[kmer] += 1
    fingerprint = ""
    for order in range(orders):
        origin = (order << 64) // orders + (1 << 63)
        ranked_indices = sorted(
            range(len(kmers)), key=lambda i: (ring_positions[i] - origin) % (1 << 64)
        )
        selected_indices = sorted((ranked_indices * tuple_size)[:tuple_size])
        fingerprint += f"{chained_hash(*(kmers[i].to_bytes(8, 'little') for i in selected_indices)) >> 32:08x}"
    return fingerprint


def compute_similarities(spark, pairs, **settings):
    fingerprints = (order_minhash(col(name), **settings) for name in "ab")
    rows = (
        table(spark, pairs, "a string, b string")
        .select(fingerprint_similarity(*fingerprints))
        .collect()
    )
    return [row[0] for row in rows]


@pytest.mark.parametrize("settings", [(2, 2, 64), (3, 4, 7), (1, 1, 1)])
def test_fingerprints_match_reference_implementation(spark, settings):
    generator = TextGenerator(12)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (4, "one"),
        (None, "la di " * 300),
    ]
    rows += [
        (length, generator.text(length)) for length in (2, 7, 8, 9, 255, 256, 3000)
    ]
    actual = fingerprint_documents(documents(spark, rows), *settings).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, reference_fingerprint(text, *settings)) for doc_id, text in rows
    )


def test_similarity_decreases_with_edit_distance(spark):
    generator = TextGenerator(13)
    text = generator.text(2000)
    other_texts = [
        *(generator.edited(text, num_edits) for num_edits in (0, 40, 200, 800)),
        generator.text(2000),
    ]
    scores = compute_similarities(
        spark, [(text, other) for other in other_texts], orders=256
    )
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] < 0.02


def test_reordering_and_repetition_reduce_similarity_for_same_kmers(spark):
    words = [f"w{i}" for i in range(1000)]
    text = " ".join(words)
    swapped = " ".join(words[500:] + words[:500])
    scores = compute_similarities(
        spark, [(text, swapped), (text, f"{text} {text}")], orders=256
    )
    assert scores == pytest.approx([0.5, 0.25], abs=0.12)


def test_fingerprints_cover_end_of_long_text_and_cjk_text(spark):
    generator = TextGenerator(14)
    prefix = generator.text(40_000)
    ideographs = "".join(chr(0x4E00 + generator.randrange(500)) for _ in range(400))
    pairs = [
        (f"{prefix} {generator.text(40_000)}", prefix),
        (ideographs, ideographs[:-10]),
    ]
    long_text_score, cjk_score = compute_similarities(spark, pairs)
    assert 0.05 < long_text_score < 0.5 and cjk_score > 0.8


def test_empty_table_and_plan_has_no_python_udf_or_shuffle(spark):
    assert fingerprint_documents(documents(spark, [])).count() == 0
    documents_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        fingerprint_documents(documents_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
