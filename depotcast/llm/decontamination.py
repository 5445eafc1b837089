"""Detect benchmark questions in a corpus, even if their numbers, units or names were changed.

Benchmark items and documents are converted to templates and joined on token window hashes. A
template match alone is not enough: slot values must also be consistent, meaning that the document
repeats a value where the benchmark does and nowhere else.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    inline,
    shiftright,
    shiftrightunsigned,
    size,
    xxhash64,
)

from depotcast.llm.tables import (
    broadcast_if_small,
    row_key,
    materialise,
    select_texts,
    unique_column_name,
    text_or_empty,
)
from depotcast.llm.templates import LITERAL, NAME, UNIT, Tokens, tokenize
from depotcast.llm.words import (
    expand_ranges,
    hash_pairs,
    hash_windows,
    lengths_to_offsets,
    slices,
    find_ngram_windows,
)

log = logging.getLogger(__name__)

_WINDOWS_SCHEMA = (
    "windows array<struct<template: long, position: long, slots: array<long>>>"
)
_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "contaminated": pa.bool_(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "matched_tokens": pa.int64(),
        "changed_slots": pa.int64(),
    }
)
_BLOOM_FILTER_BITS = (23, 28)
_BLOOM_FILTER_SHIFTS = (0, 32)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for classifying a document as contaminated.

    Windows contain `width` tokens. At most half may be slots, unless arithmetic operators between
    them compensate for the missing words, in which case the operators must also match. An item
    shorter than `width` forms a single window. Items under `min_item_tokens` are too short to match
    reliably, so they are skipped, counted in a warning and listed by `unsearched_items`. A document
    is contaminated if it matches `min_coverage` of one item, or `min_run` consecutive tokens across
    any items. Changed slots count as matched only if at least `min_consistency` of the repeated
    values repeat in both the item and the document.
    """

    width: int = 8
    min_item_tokens: int = 5
    min_coverage: float = 0.6
    min_run: int = 13
    min_consistency: float = 0.5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id, contaminated, item_id, coverage, matched_tokens, changed_slots`` per row.

    `benchmark` must have an integer ``item_id`` and a ``text`` column. The item with the highest
    coverage is reported, with ties broken by fewest changed slots, then smallest id. A window shared
    by several items counts towards each. Case, punctuation and whitespace are ignored. If nothing
    matches (e.g. null text or an empty benchmark), ``item_id`` is null and the metrics are 0.
    """
    candidates, results = _classify_documents(documents, benchmark, rule)
    defaults = {
        "contaminated": False,
        "coverage": 0.0,
        "matched_tokens": 0,
        "changed_slots": 0,
    }
    return (
        candidates.select("doc_id", "key")
        .join(results, "key", "left")
        .drop("key")
        .fillna(defaults)
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    _, results = _classify_documents(documents, benchmark, rule)
    join_key = unique_column_name(documents, "key")
    contaminated_keys = materialise(
        results.filter("contaminated").select(col("key").alias(join_key))
    )
    keyed_docs = documents.withColumn(join_key, row_key())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), join_key, "left_anti"
    ).drop(join_key)


def unsearched_items(
    benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``item_id, text`` for the items that are too short to index under `rule`."""
    return _find_unindexed_items(benchmark, _build_benchmark_index(benchmark, rule))


def _find_unindexed_items(benchmark: DataFrame, index: DataFrame) -> DataFrame:
    items = benchmark.select("item_id", "text", xxhash64(text_or_empty()).alias("item"))
    return items.join(index.select("item").distinct(), "item", "left_anti").drop("item")


def _classify_documents(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, DataFrame]:
    index = materialise(_build_benchmark_index(benchmark, rule))
    if unindexed_count := _find_unindexed_items(benchmark, index).count():
        log.warning(
            "%d benchmark items are too short to find; see unsearched_items",
            unindexed_count,
        )
    candidates = materialise(
        select_texts(documents, row_key().alias("key")).mapInArrow(
            partial(_probe_bloom_filter, rule, _build_bloom_filter(index)),
            f"doc_id long, key string, {_WINDOWS_SCHEMA}",
        )
    )
    results = (
        candidates.select("key", inline("windows"))
        .join(index, "template")
        .repartition("key")
        .sortWithinPartitions("key", "item")
        .mapInArrow(
            partial(_classify_batches, rule),
            "key string, contaminated boolean, item_id long, coverage double, "
            "matched_tokens long, changed_slots long",
        )
    )
    return candidates, results


def _build_benchmark_index(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Index the windows of each ``item``, deduplicating items by text and keeping the lowest id."""

    def extract_windows(batches: Batches) -> Batches:
        for batch in slices(batches, max_bytes=1 << 18):
            tokens = tokenize(batch["text"])
            lengths = np.diff(tokens.bounds)
            candidates = []
            for width in range(min(rule.min_item_tokens, rule.width), rule.width + 1):
                starts, rows = find_ngram_windows(tokens.bounds, width)
                starts = starts[np.minimum(lengths[rows], rule.width) == width]
                # UNIT templates keep names literal, so they match all-lowercase or all-caps copies.
                for depth in (LITERAL, UNIT, NAME):
                    candidates.append(
                        (
                            depth,
                            width,
                            starts,
                            _hash_templates(tokens, depth, width)[starts],
                        )
                    )
            columns = {
                "item_tokens": lengths,
                "windows": _build_window_lists(tokens, candidates),
            }
            yield pa.record_batch(
                {"item": batch["item"], "item_id": batch["item_id"]} | columns
            )

    return (
        benchmark.groupBy(text_or_empty().alias("text"))
        .agg(F.min(col("item_id").cast("long")).alias("item_id"))
        .withColumn("item", xxhash64("text"))
        .mapInArrow(
            extract_windows,
            f"item long, item_id long, item_tokens long, {_WINDOWS_SCHEMA}",
        )
        .select("item", "item_id", "item_tokens", inline("windows"))
        .withColumnsRenamed({"position": "item_position", "slots": "item_slots"})
    )


def _build_bloom_filter(index: DataFrame) -> Broadcast:
    """Broadcast the indexed window widths and a Bloom filter (max 32 MB) to pre-filter the join."""
    count, widths = index.agg(F.count("*"), collect_set(size("item_slots"))).first()
    num_bits = 1 << int(np.clip((64 * count).bit_length(), *_BLOOM_FILTER_BITS))
    bit_indices = (
        shiftrightunsigned("template", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        index.select(explode(array(*bit_indices)).alias("place"))
        .groupBy(shiftright("place", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, np.int64)
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return index.sparkSession.sparkContext.broadcast(
        (sorted(widths), bits.view(np.uint64))
    )


def _probe_bloom_filter(
    rule: ContaminationRule, bloom: Broadcast, batches: Batches
) -> Batches:
    widths, bits = bloom.value
    for batch in slices(batches):
        tokens, candidates = tokenize(batch["text"]), []
        for width in widths or [rule.width]:
            for depth in (LITERAL, NAME):
                templates = _hash_templates(tokens, depth, width)
                starts = np.arange(len(templates))
                for shift in _BLOOM_FILTER_SHIFTS:
                    bit_indices = templates >> shift & len(bits) * 64 - 1
                    passed = np.flatnonzero(
                        bits[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63)
                        & 1
                    )
                    starts = starts[passed]
                    templates = templates[passed]
                candidates.append((depth, width, starts, templates))
        yield batch.drop_columns("text").append_column(
            "windows", _build_window_lists(tokens, candidates)
        )


def _hash_templates(tokens: Tokens, depth: int, width: int) -> np.ndarray:
    """Hash each window's template, including its operators if most of its tokens are slots."""
    is_slot = tokens.slots(depth)
    templates = hash_windows(np.where(is_slot, tokens.kinds, tokens.values), width)
    cumulative_slots = lengths_to_offsets(is_slot)
    formula_starts = np.flatnonzero(
        2 * (cumulative_slots[width:] - cumulative_slots[:-width]) > width
    )
    for offset in range(1, width):
        templates[formula_starts] = hash_pairs(
            templates[formula_starts], tokens.signs[formula_starts + offset]
        )
    return templates


def _build_window_lists(tokens: Tokens, candidates: list[tuple]) -> pa.Array:
    """Return the valid candidate windows for each text. ``slots`` is 0 for non-slot tokens."""
    parts = [np.broadcast_arrays(*part) for part in candidates]
    depths, widths, starts, templates = (
        np.concatenate(column) for column in zip(*parts)
    )
    rows = np.searchsorted(tokens.bounds, starts, "right") - 1
    token_indices = expand_ranges(starts, widths)
    offsets = lengths_to_offsets(widths)
    kinds = tokens.kinds[token_indices]
    is_slot = (kinds != LITERAL) & (kinds <= np.repeat(depths, widths))
    slot_counts = np.diff(lengths_to_offsets(is_slot)[offsets])
    cumulative_operators = lengths_to_offsets(tokens.signs[token_indices] != 0)
    operator_counts = (
        cumulative_operators[offsets[1:]] - cumulative_operators[offsets[:-1] + 1]
    )
    # Add one because a formula without words has one fewer operator than operands.
    fixed_counts = widths - slot_counts + operator_counts + (operator_counts > 0)
    valid_indices = np.flatnonzero(
        (starts + widths <= tokens.bounds[rows + 1])
        & (slot_counts <= fixed_counts)
        & ((slot_counts > 0) | (depths == LITERAL))
    )
    valid_indices = valid_indices[np.argsort(starts[valid_indices], kind="stable")]
    slot_values = pa.ListArray.from_arrays(
        offsets, (tokens.values[token_indices] * is_slot).view(np.int64)
    )
    windows = pa.StructArray.from_arrays(
        [templates.view(np.int64), starts - tokens.bounds[rows], slot_values],
        ["template", "position", "slots"],
    )
    text_offsets = np.searchsorted(starts[valid_indices], tokens.bounds)
    return pa.ListArray.from_arrays(text_offsets, windows.take(valid_indices))


def _classify_batches(rule: ContaminationRule, batches: Batches) -> Batches:
    hits = (hit for batch in batches for hit in batch.to_pylist())
    results = []
    for key, doc_hits in groupby(hits, lambda hit: hit["key"]):
        results.append({"key": key} | _classify_document(rule, doc_hits))
        if len(results) == 1000:
            yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)
            results = []
    yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _classify_document(rule: ContaminationRule, hits: Iterator[dict]) -> dict:
    """Classify one document from its matched windows, which must be grouped by item."""
    matched_positions, best_match = set(), {}
    for (item_id, item_tokens), passage in _group_hits_into_passages(rule, hits):
        if slot_consistency(_get_slot_values(passage)) < rule.min_consistency:
            passage = [hit for hit in passage if hit["slots"] == hit["item_slots"]]
        if passage:
            matched_positions |= _covered_positions(passage, "position")
            coverage = len(_covered_positions(passage, "item_position")) / item_tokens
            changed_slots = sum(
                expected != actual for expected, actual in _get_slot_values(passage)
            )
            match = {
                "item_id": item_id,
                "coverage": coverage,
                "changed_slots": changed_slots,
            }
            best_match = min(best_match or match, match, key=_match_sort_key)
    if not best_match:
        return {}
    sorted_positions = sorted(matched_positions)
    has_min_run = any(
        b - a == rule.min_run - 1
        for a, b in zip(sorted_positions, sorted_positions[rule.min_run - 1 :])
    )
    contaminated = has_min_run or best_match["coverage"] >= rule.min_coverage
    return best_match | {
        "contaminated": contaminated,
        "matched_tokens": len(matched_positions),
    }


def _match_sort_key(match: dict) -> tuple:
    return -match["coverage"], match["changed_slots"], match["item_id"] or 0


def _group_hits_into_passages(
    rule: ContaminationRule, hits: Iterator[dict]
) -> Iterator[tuple[tuple, list[dict]]]:
    """Group hits into occurrences of an item, allowing for a few inserted or deleted tokens."""
    for item, item_hits in groupby(hits, itemgetter("item_id", "item_tokens", "item")):
        hits_by_offset = defaultdict(list)
        for hit in item_hits:
            hits_by_offset[hit["position"] - hit["item_position"]].append(hit)
        offsets = np.array(sorted(hits_by_offset))
        for nearby_offsets in np.split(
            offsets, np.flatnonzero(np.diff(offsets) > rule.width // 2) + 1
        ):
            for passage in _merge_alignments(
                [hits_by_offset[offset] for offset in nearby_offsets.tolist()]
            ):
                yield item[:2], passage


def _merge_alignments(alignments: list[list[dict]]) -> Iterator[list[dict]]:
    """Merge alignments at nearby offsets, longest first, without matching any window twice.

    An item with a repeating template, such as a list, aligns at several offsets. Conflicting
    alignments are yielded separately because merging them would make the slots look inconsistent.
    """
    merged_hits, used_windows = [], set()
    for alignment in sorted(alignments, key=len, reverse=True):
        windows = {
            (position_key, hit[position_key])
            for hit in alignment
            for position_key in ("position", "item_position")
        }
        if used_windows.isdisjoint(windows):
            merged_hits += alignment
            used_windows |= windows
        else:
            yield alignment
    yield merged_hits


def _covered_positions(hits: list[dict], position_key: str) -> set[int]:
    return {
        position
        for hit in hits
        for position in range(hit[position_key], hit[position_key] + len(hit["slots"]))
    }


def _get_slot_values(hits: list[dict]) -> list[tuple[int, int]]:
    aligned_slots = {
        (hit["position"] + offset, expected, actual)
        for hit in hits
        for offset, (expected, actual) in enumerate(
            zip(hit["item_slots"], hit["slots"])
        )
        if expected
    }
    return [(expected, actual) for _, expected, actual in sorted(aligned_slots)]


def slot_consistency(value_pairs: list[tuple]) -> float:
    """Return the fraction of repeats on either side that repeat on both, or 1 if there are none."""
    seen_expected = set()
    seen_actual = set()
    seen_pairs = set()
    is_consistent = []
    for expected, actual in value_pairs:
        if expected in seen_expected or actual in seen_actual:
            is_consistent.append((expected, actual) in seen_pairs)
        seen_expected.add(expected)
        seen_actual.add(actual)
        seen_pairs.add((expected, actual))
    return sum(is_consistent) / len(is_consistent) if is_consistent else 1.0
