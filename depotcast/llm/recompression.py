"""Recompression (Jeż, 2015): a parse in which identical passages share their interior symbols.

The parse alternates between compressing runs of one symbol and compressing pairs of a "left" and a
"right" symbol. Symbol IDs and sides are derived from content hashes, so all tasks compute the same
global IDs without sharing a dictionary.

How words are grouped at a passage boundary depends on the surrounding text. Each symbol therefore
tracks its context: the range of words it depends on. Symbols whose context lies within a window
are identical in every occurrence of that window, and the highest-ranked one is its anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from depotcast.llm.words import hash_pairs, splitmix64_mix, mark_run_starts

_STRETCH_WINDOWS = 1 << 18


class Symbols(NamedTuple):
    """Symbol `i` covers words ``cuts[i]:cuts[i + 1]`` and depends on ``low[i]:high[i]``."""

    names: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Replace each maximal run of identical symbols with a single symbol."""
    starts = np.flatnonzero(mark_run_starts(symbols.names))
    bounds = np.append(starts, len(symbols.names))
    hashes = symbols.names[starts]
    cuts = symbols.cuts[bounds]
    run_lengths = np.diff(bounds)
    runs = np.flatnonzero(run_lengths > 1)
    hashes[runs] = hash_pairs(hashes[runs], run_lengths[runs].astype(np.uint64))

    # One adjacent word usually delimits a run; otherwise include the neighbour's full context.
    low = np.minimum(symbols.low[starts], cuts[:-1] - 1)
    high = np.maximum(symbols.high[bounds[1:] - 1], cuts[1:] + 1)
    first_words = word_hashes[cuts[:-1]]
    last_words = word_hashes[cuts[1:] - 1]
    matches_previous = np.flatnonzero(last_words[1:] == last_words[:-1]) + 1
    matches_next = np.flatnonzero(first_words[1:] == first_words[:-1])
    low[matches_previous] = symbols.low[starts[matches_previous] - 1]
    high[matches_next] = symbols.high[starts[matches_next + 1]]
    return Symbols(hashes, cuts, low, high)


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Partition the alphabet by one hash bit and merge each left-right pair into one symbol."""
    is_left = (symbols.names & np.uint64(1 << level)) == 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    starts = np.flatnonzero(~is_pair_end)
    bounds = np.append(starts, len(symbols.names))
    hashes = symbols.names[starts]
    starts_with_left = is_left[starts]
    pairs = np.flatnonzero(np.diff(bounds) > 1)
    hashes[pairs] = hash_pairs(hashes[pairs], symbols.names[starts[pairs] + 1])

    # Even if unpaired, a left symbol depends on its successor and a right one on its predecessor.
    low = np.append(np.int32(-1), symbols.low)[starts + starts_with_left]
    high = np.append(symbols.high, symbols.cuts[-1] + 1)[starts + starts_with_left]
    return Symbols(hashes, symbols.cuts[bounds], low, high)


def iter_parse_levels(word_hashes: np.ndarray, count: int) -> Iterator[Symbols]:
    """Yield the word-level parse, then the result of each of `count` run and pair compressions."""
    cuts = np.arange(len(word_hashes) + 1, dtype=np.int32)
    yield (symbols := Symbols(word_hashes, cuts, cuts[:-1], cuts[1:]))
    for level in range(count):
        yield (symbols := compress_pairs(compress_runs(symbols, word_hashes), level))


def find_anchors(word_hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence ID for each window of `width` word hashes.

    Identical windows have the same anchor hash at the same offset. An anchor depends only on its
    window, so long input is parsed in overlapping chunks of bounded size.
    """
    anchor_hashes = [np.empty(0, np.uint64)]
    occurrence_ids = [np.empty(0, np.int64)]
    for chunk_index, start in enumerate(
        range(0, len(word_hashes) - width + 1, _STRETCH_WINDOWS)
    ):
        chunk_hashes, local_ids = _select_anchors(
            word_hashes[start : start + _STRETCH_WINDOWS + width - 1], width
        )
        anchor_hashes.append(chunk_hashes)
        occurrence_ids.append(local_ids + (chunk_index << 32))
    return np.concatenate(anchor_hashes), np.concatenate(occurrence_ids)


def _select_anchors(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each window's anchor from the adjacent symbol pairs of all parse levels.

    Prefer candidates long enough to be rare, then those with a small context, which can be shared
    by more windows.
    """
    num_windows = len(word_hashes) - width + 1
    target_length = min(max(width * 3 // 10, 2), 63)
    # best_scores[k, w] is the best known candidate covering all 2**k windows starting at w.
    best_scores = np.zeros((width.bit_length(), num_windows), np.int64)
    best_scores[0] = np.arange(num_windows)
    candidate_hashes = [word_hashes[:num_windows]]
    for symbols in iter_parse_levels(word_hashes, count=width.bit_length()):
        context_size = symbols.high[1:] - symbols.low[:-1]
        fits = (
            (context_size <= width)
            & (symbols.low[:-1] >= 0)
            & (symbols.high[1:] <= len(word_hashes))
        )
        indices = np.flatnonzero(fits)
        pair_hashes = splitmix64_mix(
            hash_pairs(symbols.names[indices], symbols.names[indices + 1])
        )
        length = np.minimum(
            symbols.cuts[indices + 2] - symbols.cuts[indices], target_length
        ).astype(np.int64)
        slack = np.minimum(width - context_size[indices], 255).astype(np.int64)
        candidate_ids = sum(map(len, candidate_hashes)) + np.arange(len(indices))
        scores = (
            length << 56
            | slack << 48
            | (pair_hashes >> 48).view(np.int64) << 32
            | candidate_ids
        )
        candidate_hashes.append(pair_hashes)

        first = np.maximum(symbols.high[indices + 1] - width, 0)
        stop = np.minimum(symbols.low[indices] + 1, num_windows)
        scale = np.frexp(stop - first)[1].astype(np.int64) - 1
        for start in (first, stop - (1 << scale)):
            np.maximum.at(best_scores.ravel(), scale * num_windows + start, scores)
    for scale in range(len(best_scores) - 1, 0, -1):
        half = 1 << scale - 1
        child_scores = best_scores[scale - 1]
        np.maximum(child_scores, best_scores[scale], out=child_scores)
        np.maximum(
            child_scores[half:], best_scores[scale, :-half], out=child_scores[half:]
        )
    occurrence_ids = best_scores[0] & 0xFFFFFFFF
    return np.concatenate(candidate_hashes)[occurrence_ids], occurrence_ids
