"""Distributed byte-pair encoding (BPE) and decoding.

Long texts are split recursively at the midpoint, ignoring word boundaries, and the leaf chunks are
encoded in parallel. Adjacent chunks are then merged bottom-up: the text around each boundary is
re-encoded in a window that doubles in size until its tokens match those of both chunks.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, matching the
training shard format.
"""

import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from tokenizers import Tokenizer

from depotcast.llm.tables import row_key, select_texts
from depotcast.llm.words import slices, unpack_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id long, token_ids binary"
_LEAF_SCHEMA = "doc_id long, key string, leaf long, text string"
# Exceeds the character length of a special token or contraction, so two encodings that match on
# this many tokens also split the rest of the text identically.
_MIN_MATCHING_TOKENS = 16
_INITIAL_WINDOW_CHARS = 128
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 48
_WHITESPACE_PROBE = " It's  12,\tor\n\nso!\x0b\x0c(more)\r\n"

Batches = Iterator[pa.RecordBatch]


def encode_documents(
    documents: DataFrame, tokenizer_file: str, leaf_chars: int = 32_768
) -> DataFrame:
    """Encode each full text without adding special tokens and return ``doc_id, token_ids``.

    `tokenizer_file` is a BPE definition for the `tokenizers` library and is read only on the
    driver. Texts of up to `leaf_chars` characters are encoded as a single chunk without a shuffle.
    Null and empty texts produce no token ids.
    """
    tokenizer_json = _broadcast_tokenizer(documents, tokenizer_file)
    texts = select_texts(documents)
    is_leaf = F.length("text") <= leaf_chars
    short_docs = texts.filter(is_leaf).mapInArrow(
        _with_tokenizer(_encode_texts, tokenizer_json), _ENCODED_SCHEMA
    )
    long_docs = (
        texts.filter(~is_leaf)
        .withColumn("key", row_key())
        .mapInArrow(partial(_split_documents, leaf_chars), _LEAF_SCHEMA)
        .groupBy("doc_id", "key", "leaf", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(
            _with_tokenizer(_encode_leaves, tokenizer_json),
            f"{_LEAF_SCHEMA}, copies long, token_ids binary",
        )
        .repartition("key")
        .sortWithinPartitions("key", "leaf")
        .mapInArrow(_with_tokenizer(_merge_leaves, tokenizer_json), _ENCODED_SCHEMA)
    )
    return short_docs.unionByName(long_docs)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, token_ids, text``, keeping special tokens. Null ids decode to empty text."""
    tokenizer_json = _broadcast_tokenizer(encoded, tokenizer_file)
    ids = coalesce("token_ids", lit(b"")).alias("token_ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        _with_tokenizer(_decode_batches, tokenizer_json),
        f"{_ENCODED_SCHEMA}, text string",
    )


class Encoder(dict):
    """Text encoder that caches the token ids of recent words as dict entries.

    Text is encoded word by word only if a probe shows that the tokenizer discards whitespace.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.drops_space = self._by_word(_WHITESPACE_PROBE) == self._at_once(
            _WHITESPACE_PROBE
        )

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        packed = self._at_once(word.decode())
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = packed
        return packed

    def _at_once(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _by_word(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))

    def packed(self, text: str) -> bytes:
        """Return the token ids of `text` in the binary storage format."""
        return self._by_word(text) if self.drops_space else self._at_once(text)

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of `text` as an array."""
        return np.frombuffer(self.packed(text), TOKEN_ID_DTYPE)


class EncodedChunk(NamedTuple):
    """A text chunk and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split `text` in half and return the leaf chunks in order."""
    if len(text) <= leaf_chars:
        return [text]
    middle = _skip_combining_marks(text, len(text) // 2, step=1)
    if not 0 < middle < len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_chunks(encoder: Encoder, chunks: list[EncodedChunk]) -> EncodedChunk:
    """Recursively merge adjacent chunks pairwise into a single chunk."""
    if len(chunks) == 1:
        return chunks[0]
    middle = len(chunks) // 2
    left = merge_chunks(encoder, chunks[:middle])
    right = merge_chunks(encoder, chunks[middle:])
    width = _INITIAL_WINDOW_CHARS
    while (ids := _merge_at_boundary(encoder, left, right, width)) is None:
        width *= 2
    return EncodedChunk(left.text + right.text, ids)


def _merge_at_boundary(
    encoder: Encoder, left: EncodedChunk, right: EncodedChunk, width: int
) -> np.ndarray | None:
    """Return the merged token ids, or None if `width` characters of context per side is too few.

    On each side, enough tokens must match across the chunk, its half of the window encoded alone
    and the full window. The check is skipped for a chunk that the window covers entirely.
    """
    left_context = left.text[
        _skip_combining_marks(left.text, max(len(left.text) - width, 0), step=-1) :
    ]
    right_context = right.text[: _skip_combining_marks(right.text, width, step=1)]
    tail_ids = encoder.ids(left_context)
    head_ids = encoder.ids(right_context)
    window_ids = encoder.ids(left_context + right_context)
    prefix_length = _common_prefix_length(tail_ids, window_ids)
    suffix_length = _common_prefix_length(
        head_ids[::-1], window_ids[prefix_length:][::-1]
    )
    stale_left = len(tail_ids) - prefix_length
    stale_right = len(head_ids) - suffix_length
    matched_left = _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - stale_left
    matched_right = _common_prefix_length(head_ids, right.ids) - stale_right
    if matched_left < _MIN_MATCHING_TOKENS and len(left_context) < len(left.text):
        return None
    if matched_right < _MIN_MATCHING_TOKENS and len(right_context) < len(right.text):
        return None
    boundary_ids = window_ids[prefix_length : len(window_ids) - suffix_length]
    return np.concatenate(
        [left.ids[: len(left.ids) - stale_left], boundary_ids, right.ids[stale_right:]]
    )


def _skip_combining_marks(text: str, position: int, step: int) -> int:
    """Move a split point out of a run of combining marks, which normalisation reorders together."""
    while 0 < position < len(text) and unicodedata.category(text[position]).startswith(
        "M"
    ):
        position += step
    return position


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )


def _with_tokenizer(
    process_batches: Callable[[Tokenizer, Batches], Batches], tokenizer_json: Broadcast
) -> Callable[[Batches], Batches]:
    """Supply a tokenizer, without truncation or padding, loaded only for non-empty partitions."""

    def process_partition(batches: Batches) -> Batches:
        for first_batch in batches:
            tokenizer = Tokenizer.from_str(tokenizer_json.value)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            yield from process_batches(tokenizer, chain([first_batch], batches))

    return process_partition


def _encode_leaves(tokenizer: Tokenizer, batches: Batches) -> Batches:
    encoder = Encoder(tokenizer)
    for batch in slices(batches):
        packed = [encoder.packed(text) for text in batch["text"].to_pylist()]
        yield batch.append_column("token_ids", pa.array(packed, pa.binary()))


def _encode_texts(tokenizer: Tokenizer, batches: Batches) -> Batches:
    return (batch.drop_columns("text") for batch in _encode_leaves(tokenizer, batches))


def _split_documents(leaf_chars: int, batches: Batches) -> Batches:
    for batch in slices(batches):
        for row_index, text in enumerate(batch["text"].to_pylist()):
            leaves = split_into_leaves(text, leaf_chars)
            doc_keys = batch.select(["doc_id", "key"]).take([row_index] * len(leaves))
            leaf_keys = doc_keys.append_column("leaf", pa.array(range(len(leaves))))
            yield leaf_keys.append_column("text", pa.array(leaves))


def _merge_leaves(tokenizer: Tokenizer, batches: Batches) -> Batches:
    encoder = Encoder(tokenizer)
    rows = (row for batch in slices(batches) for row in batch.to_pylist())
    for (_, doc_id, copies), leaves in groupby(
        rows, itemgetter("key", "doc_id", "copies")
    ):
        chunks = [
            EncodedChunk(row["text"], np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE))
            for row in leaves
        ]
        packed = merge_chunks(encoder, chunks).ids.tobytes()
        result = {
            "doc_id": pa.array([doc_id], pa.int64()),
            "token_ids": pa.array([packed]),
        }
        for _ in range(copies):
            yield pa.record_batch(result)


def _decode_batches(tokenizer: Tokenizer, batches: Batches) -> Batches:
    max_token_id = max(tokenizer.get_vocab().values())
    vocab = pa.array(
        [tokenizer.id_to_token(token_id) for token_id in range(max_token_id + 1)]
    )
    for batch in slices(batches, "token_ids"):
        data, offsets = unpack_binary_array(batch["token_ids"])
        ids = data.view(TOKEN_ID_DTYPE)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        token_lists = pa.ListArray.from_arrays(offsets, vocab.take(ids))
        if tokenizer.decoder is None:
            texts = pc.binary_join(token_lists, " ")
        else:
            texts = pa.array(
                map(tokenizer.decoder.decode, token_lists.to_pylist()), pa.string()
            )
        yield batch.append_column("text", texts)
