"""Split and hash the texts in an Arrow batch without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_ROW_OVERHEAD_BYTES = 64


class WordSpans(NamedTuple):
    """Word `w` is ``data[starts[w]:ends[w]]``; text `t` has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_batch_ranges(
    values: pa.Array, max_bytes: int = 1 << 20
) -> Iterable[tuple[int, int]]:
    """Return row ranges of about `max_bytes` each. Oversized values are not split."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(mark_run_starts((np.cumsum(sizes) - sizes) // max_bytes))
    return pairwise([*starts.tolist(), len(values)])


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `column` to bound memory usage during processing."""
    for batch in batches:
        for start, stop in iter_batch_ranges(batch[column], max_bytes):
            yield batch.slice(start, stop - start)
    # Workers are reused and would otherwise retain this memory while idle.
    pa.default_memory_pool().release_unused()


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose value `i` is the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Call `unpack_binary_array` with a space appended to each text so no word spans two texts."""
    return unpack_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def word_spans_from_mask(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    """Return the spans of bytes marked `in_word` in the output of `unpack_with_separators`."""
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = unpack_with_separators(texts)
    return word_spans_from_mask(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )


def words_to_binary_array(words: WordSpans) -> pa.Array:
    """Return all words as a single binary array."""
    words_and_gaps = pack_binary_array(
        words.data, np.append(0, np.column_stack([words.starts, words.ends]))
    )
    return words_and_gaps.take(np.arange(1, len(words_and_gaps), 2))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values + _HASH_MULTIPLIER
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64_mix(left * _HASH_MULTIPLIER + right)


def hash_words(words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes, deterministic across tasks."""
    padded = np.append(words.data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    lengths = words.ends - words.starts
    first_block = blocks[words.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = hash_pairs(lengths.astype(np.uint64), first_block)
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        next_block = (
            blocks[words.starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = hash_pairs(hashes[pending_indices], next_block)
        pending_indices = pending_indices[remaining_bytes > 8]
    for i in pending_indices:
        hashes[i] = xxhash.xxh3_64_intdigest(
            words.data[words.starts[i] : words.ends[i]]
        )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values using prefix doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def find_ngram_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and text index of each `width`-word window within one text."""
    window_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return expand_ranges(bounds[:-1], window_counts), np.repeat(
        np.arange(len(window_counts)), window_counts
    )
