"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of labelled text. A document is
greedily parsed into the longest phrases that occur in the sample. Each phrase costs the bits needed
to encode its offset in the sample, and the language with the shortest encoding is predicted.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    xxhash64,
)

from depotcast.llm.tables import select_texts, text_or_empty
from depotcast.llm.words import lengths_to_offsets, slices

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 256
_AUTOMATON_SCHEMA = "lang string, sample_bytes long, edges binary"
_LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_LANE_BYTES = 512
_LOOKBACK_BYTES = 64
_PADDING, _UNSEEN = 0, 1


def identify_languages(
    documents: DataFrame,
    labelled_df: DataFrame,
    passages_per_language: int = 256,
    max_passages: int = 2048,
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, bits_per_byte`` for each document, using its full text.

    Models are trained on the ``text`` and ``lang`` columns of `labelled_df`, ignoring rows with a
    null language or no letters. At most `passages_per_language` passages of 256 characters are
    sampled per language, and at most `max_passages` in total, which bounds the broadcast size.

    ``score`` is the posterior probability of the predicted language. Ties go to the language with
    more labelled texts, then to the first by name. Texts with no letters get ``und`` with score 0,
    as do all texts when there is no training data.
    """
    models = _train_language_models(labelled_df, passages_per_language, max_passages)
    broadcast_models = documents.sparkSession.sparkContext.broadcast(models)
    return select_texts(
        documents, text_or_empty().rlike(_LETTER).alias("has_letter")
    ).mapInArrow(
        partial(_predict, broadcast_models),
        "doc_id long, lang_pred string, score double, bits_per_byte double",
    )


def _train_language_models(
    labelled_df: DataFrame, passages_per_language: int, max_passages: int
) -> list[dict]:
    valid_df = labelled_df.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    text_hash = xxhash64("text")
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct(text_hash))
    text_counts = dict(counts_df.limit(max_passages + 1).collect())
    if len(text_counts) > max_passages:
        raise ValueError(
            f"max_passages={max_passages} leaves some languages without a passage"
        )
    if not text_counts:
        return []
    quota = min(passages_per_language, max_passages // len(text_counts))
    count_map = create_map(
        *(lit(value) for entry in text_counts.items() for value in entry)
    )
    sampled_df = valid_df.filter(
        pmod(text_hash, count_map[col("lang")]) < 2 * quota
    ).distinct()
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    # Sample round-robin across texts, each from a hash-based offset, so long texts don't dominate.
    round_index = pmod(col("number") - pmod("draw", "passages"), "passages")
    round_robin_window = Window.partitionBy("lang").orderBy(round_index, "draw")
    automata_df = (
        sampled_df.select("lang", text_hash.alias("draw"), passages.alias("all"))
        .withColumn("passages", size("all"))
        .select("lang", "draw", "passages", posexplode("all").alias("number", "text"))
        .select("lang", "text", row_number().over(round_robin_window).alias("rank"))
        .filter(col("rank") <= quota)
        .groupBy("lang")
        .applyInArrow(_build_automaton, _AUTOMATON_SCHEMA)
    )
    return [
        row.asDict() | {"texts": text_counts[row.lang]}
        for row in sorted(automata_df.collect())
    ]


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample = b"".join(normalise_texts(passages.sort_by("rank")["text"]))
    row = {"lang": passages["lang"][0].as_py(), "sample_bytes": len(sample)}
    return pa.Table.from_pylist(
        [row | {"edges": build_suffix_automaton(sample).tobytes()}]
    )


def normalise_texts(texts: pa.Array) -> list[bytes]:
    """Return lowercase UTF-8 with single spaces around words and no ASCII digits or punctuation."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())
        for text in lowercased
    ]


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the suffix automaton of `sample` as ``state, byte, next state`` rows, rooted at 0."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


class TextLanes:
    """Texts split into zero-padded, fixed-length chunks (lanes) for vectorised parsing."""

    def __init__(self, texts: list[bytes]) -> None:
        lane_counts = [len(text) // _LANE_BYTES + 1 for text in texts]
        padded = b"".join(
            text.ljust(n * _LANE_BYTES, b"\0") for text, n in zip(texts, lane_counts)
        )
        self.steps = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        self.first = lengths_to_offsets(lane_counts)[:-1]


class CrossParser:
    """Suffix automaton transition table in which a mismatched byte starts a new phrase.

    States are row offsets into the table. The leading rows, one per byte of the alphabet, are
    phrase-start states, so the phrase count is the number of visits to those rows.
    """

    def __init__(self, edges: np.ndarray) -> None:
        source, byte, target = edges.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 2
        self.columns = np.full(256, _UNSEEN, np.uint8)
        self.columns[0] = _PADDING
        self.columns[alphabet] = np.arange(2, width)
        self.beginnings = width * width
        self.start = _UNSEEN * width

        table = np.tile(
            np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
        )
        table[:, _PADDING] = self.beginnings
        table[width + source, self.columns[byte]] = (width + target) * width
        table[self.columns[byte[source == 0]]] = table[width + target[source == 0]]
        self.table = table.ravel()

    def phrases(self, lanes: TextLanes) -> np.ndarray:
        """Count the phrases in the greedy parse of each full text.

        Each lane starts in the previous lane's end state. That state is first estimated from the
        last few bytes, then lanes with a stale start state are reparsed until the states converge.
        """
        steps = self.columns[lanes.steps]
        prev_start_states = np.full(steps.shape[1], -1, np.int32)
        end_states, counts = self._run(
            steps[-_LOOKBACK_BYTES:], np.full_like(prev_start_states, self.start)
        )
        while True:
            start_states = np.roll(end_states, 1)
            start_states[lanes.first] = self.start
            stale = np.flatnonzero(start_states != prev_start_states)
            if not len(stale):
                return np.add.reduceat(counts, lanes.first)
            end_states[stale], counts[stale] = self._run(
                steps.take(stale, axis=1), start_states[stale]
            )
            prev_start_states = start_states

    def _run(
        self, steps: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        visited = np.empty(steps.shape, np.int32)
        for columns, next_states in zip(steps, visited):
            states = self.table.take(states + columns, out=next_states, mode="clip")
        return states.copy(), (visited < self.beginnings).sum(axis=0)


def _predict(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    models = shared.value
    languages = pa.array([*(model["lang"] for model in models), UNDETERMINED])
    parsers = [
        CrossParser(np.frombuffer(model["edges"], np.int32).reshape(-1, 3))
        for model in models
    ]
    # A phrase encodes a sample offset or one of 256 literal bytes, so tiny samples aren't favoured.
    phrase_bits = np.array([math.log2(model["sample_bytes"] + 256) for model in models])
    prior_bits = -np.log2([model["texts"] for model in models])
    for batch in slices(batches, max_bytes=1 << 22):
        predicted = np.full(len(batch), len(models))
        score = np.zeros(len(batch))
        bits_per_byte = np.full(len(batch), np.nan)
        rows = np.flatnonzero(batch["has_letter"].to_numpy(zero_copy_only=False))
        if models and len(rows):
            texts = normalise_texts(batch["text"].take(rows))
            lanes = TextLanes(texts)
            bits = (
                np.column_stack([parser.phrases(lanes) for parser in parsers])
                * phrase_bits
            )
            total_bits = bits + prior_bits
            predicted[rows] = total_bits.argmin(axis=1)
            score[rows] = 1 / np.exp2(
                total_bits.min(axis=1, keepdims=True) - total_bits
            ).sum(axis=1)
            bits_per_byte[rows] = bits[np.arange(len(rows)), predicted[rows]] / [
                len(text) for text in texts
            ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": languages.take(predicted),
                "score": score,
                "bits_per_byte": pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
            }
        )
