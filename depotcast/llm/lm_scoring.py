"""Score documents with a recurrent language model trained on the corpus itself.

The network predicts a symbol: end of document, one of the most frequent words, or the "stem" of any
other word (its trailing punctuation mark, or else its first two bytes). A symbol's probability is
split among its words in proportion to their add-one smoothed counts, with one extra count for all
unseen words. This covers the full corpus vocabulary while keeping the network small enough to
train on every token.

Training is data-parallel: in each phase, every task starts from the same weights and trains on its
own partition, and the resulting weights are averaged.
"""

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    substring,
    when,
    xxhash64,
)

from depotcast.llm.gru import (
    END,
    ModelShape,
    Weights,
    init_weights,
    log_likelihoods,
    train,
)
from depotcast.llm.tables import materialise, select_texts
from depotcast.llm.words import (
    lengths_to_offsets,
    pack_binary_array,
    slices,
    split_words,
    unpack_binary_array,
    words_to_binary_array,
)

_SYMBOL_DTYPE = np.dtype("<u2")
_UNKNOWN_SYMBOL = END + 1
_END_TOKEN = b""
_STEM_BYTES = 2
_PUNCTUATION = [mark.encode() for mark in string.punctuation]
_MAX_SHARED_WORD_BYTES = 32
_SLICE_BYTES = 1 << 22
_SAMPLING_RANGE = 1 << 40
_ENCODED_SCHEMA = (
    "doc_id long, training boolean, symbols binary, n_tokens long, n_shared long, "
    "log_counts double, log_masses double, rare array<binary>"
)

Batches = Iterator[pa.RecordBatch]


class Training(NamedTuple):
    """Training hyperparameters.

    A single task first trains on about `warm_up_tokens` tokens, so that the parallel tasks start
    from common features. The remaining data is split across `phases` rounds. Backpropagation
    through time is truncated to `steps` tokens.
    """

    warm_up_tokens: int = 2_000_000
    warm_up_updates: int = 500
    warm_up_rate: float = 0.03
    phases: int = 2
    rate: float = 0.01
    steps: int = 16
    seed: int = 0


def score_documents(
    documents: DataFrame,
    train_filter: Column | None = None,
    shape: ModelShape = ModelShape(),
    training: Training = Training(),
    max_shared_words: int = 262_144,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity``.

    Word counts and the network are fitted on the rows matching `train_filter` (all by default).
    Tokens are the ASCII-lowercased words plus an end token, so an empty text has one token.
    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under an add-one unigram model. With no training rows, all tokens are unknown,
    ``base_score`` is 0 and the network is untrained.

    Counts for at most `max_shared_words` words are broadcast; the rest are looked up with a join.
    """
    is_training = (
        lit(True) if train_filter is None else coalesce(train_filter, lit(False))
    )
    texts_df = select_texts(documents, is_training.alias("training"))
    counts_df = materialise(
        texts_df.filter("training")
        .select("text")
        .mapInArrow(_count_tokens, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    n_tokens, vocab_size, is_broadcast = _summarise_counts(counts_df, max_shared_words)
    lexicon = _build_lexicon(
        counts_df, is_broadcast, shape.symbols, n_tokens + vocab_size
    )
    encode = partial(
        _encode_batches, documents.sparkSession.sparkContext.broadcast(lexicon)
    )
    encoded_df = materialise(
        texts_df.mapInArrow(encode, _ENCODED_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    initial_weights = init_weights(shape, lexicon["masses"], training.seed)
    weights = _fit(
        encoded_df.filter("training"), n_tokens, shape, initial_weights, training
    )

    rare_stats_df = (
        encoded_df.select("row", explode("rare").alias("word"))
        .join(counts_df.filter(~is_broadcast), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("log_rare"),
        )
    )
    scored_df = encoded_df.drop("rare").mapInArrow(
        partial(_score_batches, shape, weights),
        encoded_df.drop("rare", "symbols")
        .withColumn("log_symbols", col("log_counts"))
        .schema,
    )
    log_counts = col("log_counts") + coalesce("log_rare", lit(0.0))
    score = col("log_symbols") + log_counts - col("log_masses")
    return scored_df.join(rare_stats_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_shared") + coalesce("n_rare", lit(0))).alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (log_counts - col("n_tokens") * math.log10(n_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary, each token's index into it, and the per-text token offsets."""
    words = split_words(pc.ascii_lower(texts))
    encoded = words_to_binary_array(words).dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(encoded.dictionary)
    )
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([_END_TOKEN])])
    return vocab, token_ids.astype(np.intp), words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Batches) -> Batches:
    for batch in slices(batches, max_bytes=_SLICE_BYTES):
        vocab, token_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch({"word": vocab, "count": np.bincount(token_ids)})


def _summarise_counts(
    counts_df: DataFrame, max_shared_words: int
) -> tuple[int, int, Column]:
    """Return the token count, vocabulary size and a filter for at most `max_shared_words` words."""
    bit_length = length(F.bin("count"))
    buckets = sorted(
        counts_df.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect()
    )
    vocab_size = remaining = sum(n_words for _, n_words, _ in buckets)
    cutoff_bits = 0
    for n_bits, n_words, _ in buckets:
        if remaining > max_shared_words:
            remaining = remaining - n_words
            cutoff_bits = n_bits
    is_broadcast = (bit_length > cutoff_bits) & (
        length("word") <= _MAX_SHARED_WORD_BYTES
    )
    return sum(n_tokens for _, _, n_tokens in buckets), vocab_size, is_broadcast


def _build_lexicon(
    counts_df: DataFrame, is_broadcast: Column, n_symbols: int, total_mass: int
) -> dict:
    """Collect the broadcast word counts, the words and stems used as symbols, and symbol masses.

    A word's mass is its count plus one. Symbols are ordered `END`, `_UNKNOWN_SYMBOL`, words, stems.
    """
    is_end = col("word") == lit(_END_TOKEN)
    sort_keys = [("count", "descending"), ("word", "ascending")]
    broadcast_counts = (
        counts_df.filter(is_broadcast | is_end).toArrow().sort_by(sort_keys)
    )
    end_count = sum(
        broadcast_counts.filter(pc.field("word") == _END_TOKEN)["count"].to_pylist()
    )
    top_words = broadcast_counts.filter(pc.field("word") != _END_TOKEN)[
        : n_symbols // 2 - 1
    ].to_pydict()
    last_byte = substring("word", -1, 1)
    stem = when(last_byte.isin(_PUNCTUATION), last_byte).otherwise(
        substring("word", 1, _STEM_BYTES)
    )
    stems = (
        counts_df.filter(~is_end & ~col("word").isin(top_words["word"]))
        .groupBy(stem.alias("stem"))
        .agg((F.sum(col("count") + 1) + 1).alias("mass"))
        .orderBy(desc("mass"), "stem")
        .limit(n_symbols - 2 - len(top_words["word"]))
        .toArrow()
        .to_pydict()
    )
    masses = [
        end_count + 1,
        0,
        *(count + 1 for count in top_words["count"]),
        *stems["mass"],
    ]
    masses[_UNKNOWN_SYMBOL] = max(total_mass + len(stems["stem"]) - sum(masses), 0) + 1
    return {
        "shared": broadcast_counts.combine_chunks(),
        "heads": pa.array([_END_TOKEN, None, *top_words["word"]], pa.binary()),
        "stems": pa.array(stems["stem"], pa.binary()),
        "masses": np.pad(np.array(masses, float), (0, n_symbols - len(masses))),
    }


def _extract_stems(words: pa.Array) -> pa.Array:
    last_byte = pc.binary_slice(pc.binary_reverse(words), 0, 1)
    is_punctuation = pc.is_in(last_byte, pa.array(_PUNCTUATION))
    return pc.if_else(is_punctuation, last_byte, pc.binary_slice(words, 0, _STEM_BYTES))


def _encode_batches(shared_lexicon: Broadcast, batches: Batches) -> Batches:
    """Yield each document's symbols, lexicon-based score terms and out-of-lexicon words."""
    lexicon = shared_lexicon.value
    broadcast_counts = lexicon["shared"]
    top_words = lexicon["heads"]
    for batch in slices(batches, max_bytes=_SLICE_BYTES):
        vocab, token_ids, offsets = _tokenize(batch["text"])
        word_index = pc.index_in(vocab, broadcast_counts["word"].cast(pa.binary()))
        counts = broadcast_counts["count"].take(word_index).fill_null(0).to_numpy()
        stem_index = pc.index_in(_extract_stems(vocab), lexicon["stems"])
        symbols = pc.coalesce(
            pc.index_in(vocab, top_words),
            pc.add(stem_index, len(top_words)),
            _UNKNOWN_SYMBOL,
        )
        symbols = symbols.to_numpy().astype(_SYMBOL_DTYPE)
        is_rare = (counts == 0)[token_ids]
        rare_offsets = lengths_to_offsets(
            np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
        )
        log_counts, log_masses = (
            np.add.reduceat(np.log10(mass)[token_ids], offsets[:-1])
            for mass in (counts + 1, lexicon["masses"][symbols])
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "training": batch["training"],
                "symbols": pack_binary_array(symbols[token_ids], offsets),
                "n_tokens": np.diff(offsets),
                "n_shared": np.diff(offsets - rare_offsets),
                "log_counts": log_counts,
                "log_masses": log_masses,
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, vocab.take(token_ids[is_rare])
                ),
            }
        )


def _fit(
    encoded_df: DataFrame,
    n_tokens: int,
    shape: ModelShape,
    weights: np.ndarray,
    training: Training,
) -> np.ndarray:
    """Train on all documents, assigning each to exactly one phase by hash."""
    hashed_df = encoded_df.select(
        "symbols", pmod(xxhash64("doc_id", "symbols"), _SAMPLING_RANGE).alias("draw")
    )
    warm_up_end = min(
        _SAMPLING_RANGE * training.warm_up_tokens // max(n_tokens, 1), _SAMPLING_RANGE
    )
    warm_up_df = hashed_df.filter(col("draw") < warm_up_end).distinct().repartition(1)
    train_fn = partial(train, steps=training.steps)
    warm_up_fn = partial(
        train_fn, rate=training.warm_up_rate, min_updates=training.warm_up_updates
    )
    weights = _run_training_round(warm_up_df, shape, weights, warm_up_fn)
    bounds = {
        warm_up_end + (_SAMPLING_RANGE - warm_up_end) * i // training.phases
        for i in range(training.phases + 1)
    }
    for low, high in pairwise(sorted(bounds)):
        phase_df = hashed_df.filter(col("draw").between(low, high - 1))
        weights = _run_training_round(
            phase_df, shape, weights, partial(train_fn, rate=training.rate)
        )
    return weights


def _run_training_round(
    df: DataFrame, shape: ModelShape, initial_weights: np.ndarray, train_fn: partial
) -> np.ndarray:
    """Train on each partition from `initial_weights` and return the token-weighted average."""

    def train_partition(batches: Batches) -> Batches:
        weights = Weights(shape, initial_weights.copy())
        n_tokens = 0
        for batch in slices(batches, "symbols", 4 * _SLICE_BYTES):
            stream = unpack_binary_array(batch["symbols"])[0].view(_SYMBOL_DTYPE)
            train_fn(weights, stream)
            n_tokens += len(stream)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [n_tokens], "weights": [weights.flat.astype(float)]}
            )

    averaged = (
        df.sortWithinPartitions("draw")
        .mapInArrow(train_partition, "tokens long, weights array<double>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg((F.sum(col("weight") * col("tokens")) / F.sum("tokens")).alias("weight"))
        .toArrow()
    )
    weights = initial_weights.copy()
    weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return weights


def _score_batches(shape: ModelShape, flat: np.ndarray, batches: Batches) -> Batches:
    for batch in slices(batches, "symbols", 4 * _SLICE_BYTES):
        data, byte_offsets = unpack_binary_array(batch["symbols"])
        stream = data.view(_SYMBOL_DTYPE)
        offsets = byte_offsets // _SYMBOL_DTYPE.itemsize
        log_probs = log_likelihoods(Weights(shape, flat), stream, offsets)
        yield batch.drop_columns("symbols").append_column(
            "log_symbols", log_probs / math.log(10)
        )
