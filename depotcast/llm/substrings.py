"""Substring deduplication: remove passages that already occur earlier in the corpus.

Recompression assigns each word window an anchor: a high-level symbol shared by all identical
windows and by several adjacent ones. The first shuffle finds anchors that occur more than once.
Only their windows can be duplicates, so only those get a full 96-bit hash and enter the second
shuffle, which finds the earliest occurrence of each hash.

There is one entry every few words, too many to store as individual rows. Entries are shuffled as
packed arrays, hash-partitioned into buckets of bounded size, with equal hashes combined map-side.
Duplicates are shuffled back in the same format, partitioned by document.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64

from depotcast.llm.recompression import find_anchors
from depotcast.llm.tables import (
    doc_id_sort_key,
    materialise,
    select_texts,
    text_or_empty,
)
from depotcast.llm.words import (
    expand_ranges,
    hash_windows,
    hash_words,
    splitmix64_mix,
    pack_binary_array,
    mark_run_starts,
    slices,
    split_words,
    unpack_binary_array,
    find_ngram_windows,
)

# `count` consecutive windows starting at `start`, in the row identified by `order` and `variant`.
_RANGE_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4")])
_ENTRY_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("check", "<u4"),
        *_RANGE_DTYPE.descr,
        ("order", "<i8"),
        ("variant", "<i8"),
    ]
)
_ROW_KEY = ["order", "variant"]
_BUCKET_SCHEMA = "bucket long, settled boolean, entries binary"
_BYTES_PER_WORD = 6
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)

Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame, width: int = 50, entries_per_bucket: int = 500_000
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text, removed`` for every document.

    A word is removed if it lies in a window of `width` words that also occurs earlier, either in a
    document with a smaller ID or in the same document. Windows are compared on the original input.
    ``text`` contains the remaining words joined by a space, and ``removed`` the word index ranges.

    Null IDs sort last, and different texts with the same ID are ordered by hash. Duplicate rows do
    not count as earlier than each other. A task holds about `entries_per_bucket` entries at a time.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    text_hash = xxhash64(text_or_empty()).alias("variant")
    texts = select_texts(documents, doc_id_sort_key().alias("order"), text_hash)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    find_duplicates = partial(
        _find_duplicate_ranges,
        math.ceil(total_bytes / _BYTES_PER_WORD / entries_per_bucket),
        entries_per_bucket,
    )
    candidate_ranges_df = materialise(
        find_duplicates(texts, partial(_build_anchor_entries, width), spare_first=False)
    )
    candidates_df = texts.join(candidate_ranges_df, _ROW_KEY)
    duplicates_df = find_duplicates(
        candidates_df, partial(_build_window_entries, width), spare_first=True
    )
    return texts.join(duplicates_df, _ROW_KEY, "left").mapInArrow(
        partial(_remove_ranges_from_batches, width), _RESULT_SCHEMA
    )


def _build_anchor_entries(width: int, batch: pa.RecordBatch) -> np.ndarray:
    words = split_words(batch["text"])
    anchor_hashes, occurrence_ids = find_anchors(hash_words(words), width)
    windows, row_indices = find_ngram_windows(words.bounds, width)
    run_starts = np.flatnonzero(mark_run_starts(occurrence_ids[windows]))
    entries = _build_entries(
        batch,
        row_indices[run_starts],
        windows[run_starts] - words.bounds[row_indices[run_starts]],
    )
    entries["name"], entries["count"] = anchor_hashes[windows[run_starts]], np.diff(
        run_starts, append=len(windows)
    )
    return entries


def _build_window_entries(width: int, batch: pa.RecordBatch) -> np.ndarray:
    data, offsets = unpack_binary_array(batch["ranges"])
    ranges = data.view(_RANGE_DTYPE)
    range_rows = np.repeat(
        np.arange(len(batch)), np.diff(offsets) // _RANGE_DTYPE.itemsize
    )
    row_indices = np.repeat(range_rows, ranges["count"])
    entries = _build_entries(
        batch, row_indices, expand_ranges(ranges["start"], ranges["count"])
    )
    words = split_words(batch["text"])
    hashes = hash_words(words)
    windows = words.bounds[row_indices] + entries["start"]
    entries["name"] = hash_windows(hashes, width)[windows]
    entries["check"] = hash_windows(splitmix64_mix(hashes), width)[windows] >> 32
    return entries


def _build_entries(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    entries = np.zeros(len(row_indices), _ENTRY_DTYPE)
    entries["start"], entries["count"] = starts, 1
    for column in _ROW_KEY:
        entries[column] = batch[column].to_numpy()[row_indices]
    return entries


def _find_duplicate_ranges(
    buckets: int,
    held: int,
    texts: DataFrame,
    entries_of: Callable[[pa.RecordBatch], np.ndarray],
    spare_first: bool,
) -> DataFrame:
    """Return each row's packed ``ranges`` for entries whose hash occurs more than once."""

    def partition_by_document(duplicates: np.ndarray) -> pa.RecordBatch:
        merged = _merge_ranges(duplicates)
        row_hashes = splitmix64_mix(
            (merged["order"] ^ merged["variant"]).view(np.uint64)
        )
        return _to_buckets(merged, row_hashes % buckets, settled=True)

    def combine_and_partition(batches: Batches) -> Batches:
        for entries in _rebatch(map(entries_of, slices(batches)), held):
            unique_entries, duplicates = _deduplicate_entries(entries, spare_first)
            yield _to_buckets(
                unique_entries, unique_entries["name"] % buckets, settled=False
            )
            yield partition_by_document(duplicates)

    def reduce_bucket(batches: Batches) -> Batches:
        pending, num_added = [], 0
        for batch in slices(batches, "entries"):
            is_resolved = batch["settled"].to_numpy(zero_copy_only=False)
            yield partition_by_document(_from_buckets(batch.filter(is_resolved)))
            pending.append(_from_buckets(batch.filter(~is_resolved)))
            num_added += len(pending[-1])
            if num_added > held:
                unique_entries, duplicates = _deduplicate_entries(
                    np.concatenate(pending), spare_first
                )
                pending, num_added = [unique_entries], 0
                yield partition_by_document(duplicates)
        yield partition_by_document(
            _deduplicate_entries(np.concatenate(pending), spare_first)[1]
        )

    return (
        texts.mapInArrow(combine_and_partition, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_ranges_by_row, "order long, variant long, ranges binary")
    )


def _rebatch(chunks: Iterable[np.ndarray], batch_size: int) -> Iterator[np.ndarray]:
    pending, size = [], 0
    for chunk in chunks:
        pending.append(chunk)
        size += len(chunk)
        if size >= batch_size:
            yield np.concatenate(pending)
            pending, size = [], 0
    if size:
        yield np.concatenate(pending)


def _deduplicate_entries(
    entries: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest entry for each hash, and the entries identified as duplicates."""
    hash_order = np.argsort(entries["name"])
    is_run_start = mark_run_starts(entries["name"][hash_order])
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    candidates = _sort_entries(
        entries.take(hash_order[~is_singleton]), "name", "check", *_ROW_KEY, "start"
    )
    is_first = mark_run_starts(candidates["name"], candidates["check"])
    if spare_first:
        position_rank = np.cumsum(
            mark_run_starts(
                candidates["order"], candidates["variant"], candidates["start"]
            )
        )
        is_duplicate = position_rank > np.maximum.accumulate(position_rank * is_first)
    else:
        is_duplicate = np.ones(len(candidates), bool)
    unique_entries = np.concatenate(
        [entries.take(hash_order[is_singleton]), candidates.compress(is_first)]
    )
    return unique_entries, candidates.compress(is_duplicate)


def _sort_entries(entries: np.ndarray, *fields: str) -> np.ndarray:
    return entries.take(np.lexsort([entries[field] for field in reversed(fields)]))


def _merge_ranges(entries: np.ndarray) -> np.ndarray:
    """Sort window ranges by row and start position, and merge adjacent ranges."""
    entries = _sort_entries(entries, *_ROW_KEY, "start")
    is_range_start = mark_run_starts(entries["order"], entries["variant"])
    is_range_start[1:] |= (
        entries["start"][1:] != entries["start"][:-1] + entries["count"][:-1]
    )
    merged = entries.compress(is_range_start)
    merged["count"] = np.add.reduceat(entries["count"], np.flatnonzero(is_range_start))
    merged["name"] = merged["check"] = 0
    return merged


def _to_buckets(
    entries: np.ndarray, buckets: np.ndarray, settled: bool
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(mark_run_starts(buckets[order]))
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].view(np.int64),
            "settled": np.full(len(bucket_starts), settled),
            "entries": pack_binary_array(
                entries.take(order), np.append(bucket_starts, len(order))
            ),
        }
    )


def _from_buckets(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_binary_array(batch["entries"])[0].view(_ENTRY_DTYPE)


def _group_ranges_by_row(bucket: pa.Table) -> pa.Table:
    entries = _merge_ranges(
        np.concatenate([_from_buckets(batch) for batch in bucket.to_batches()])
    )
    row_starts = np.flatnonzero(mark_run_starts(entries["order"], entries["variant"]))
    ranges = pack_binary_array(
        entries[["start", "count"]].astype(_RANGE_DTYPE),
        np.append(row_starts, len(entries)),
    )
    return pa.table(
        {column: entries[column][row_starts] for column in _ROW_KEY}
        | {"ranges": ranges}
    )


def _remove_ranges_from_batches(width: int, batches: Batches) -> Batches:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in slices(batches):
        rows = zip(
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["ranges"].to_pylist(),
        )
        word_counts, removed_counts, cleaned_texts, removed_spans = zip(
            *(_remove_ranges_from_text(width, *row) for row in rows)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": word_counts,
                "n_removed": removed_counts,
                "text": pa.array(cleaned_texts, pa.string()),
                "removed": pa.array(removed_spans, spans_type),
            }
        )


def _remove_ranges_from_text(
    width: int, text: bytes, packed_ranges: bytes | None
) -> tuple[int, int, bytes, list]:
    words = text.split()
    if not packed_ranges:
        return len(words), 0, b" ".join(words), []
    ranges = np.frombuffer(packed_ranges, _RANGE_DTYPE)
    start_counts = np.bincount(ranges["start"], minlength=len(words) + 1)
    end_counts = np.bincount(
        ranges["start"] + ranges["count"] + width - 1, minlength=len(words) + 1
    )
    is_removed = np.cumsum(start_counts - end_counts) > 0
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    cleaned_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        cleaned_text,
        list(zip(bounds[::2], bounds[1::2])),
    )
