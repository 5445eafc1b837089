"""Order MinHash fingerprints (Marçais et al., 2019), as native Spark SQL expressions.

Each word k-mer is tagged with its occurrence number so that repeats count. For each of several
random permutations, the first few tagged k-mers are selected, sorted by text position and hashed
together. Two texts match on such a tuple only if they have the same k-mers in the same order, so
similarity decreases with edit distance, even for edits that leave the set of k-mers unchanged.

The permutations are rotations of one hash ring. Each is uniformly random, and all of them can be
derived from a single sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    try_mod,
    when,
    xxhash64,
)

from depotcast.llm.arrays import Search, let, with_binary_search
from depotcast.llm.tables import text_or_empty

# Scripts written without spaces (Thai, Chinese, Japanese) are tokenized per character.
_TOKEN_PATTERN = r"[^\s\u0E00-\u0E7F\u2E80-\u9FFF]+|\S"
_HEX_DIGITS = 8
# Pack the hash and position into one long to avoid sorting structs.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def fingerprint_documents(
    documents: DataFrame, kmer_words: int = 2, tuple_size: int = 2, orders: int = 64
) -> DataFrame:
    """Return ``doc_id, fingerprint`` for each document's full text, without a shuffle."""
    signature = order_minhash(text_or_empty(), kmer_words, tuple_size, orders)
    return documents.select("doc_id", signature.alias("fingerprint"))


def order_minhash(
    text: Column, kmer_words: int = 2, tuple_size: int = 2, orders: int = 64
) -> Column:
    """Return the fingerprint of `text`: eight hex digits for each of `orders` k-mer tuples.

    One k-mer ends at each word, so the leading k-mers are shorter. Whitespace is only a delimiter,
    so null, empty and blank texts have the same fingerprint.
    """

    def hash_kmers(words: Column) -> Column:
        return transform(
            words,
            lambda word, i: xxhash64(
                word, *(get(words, i - k) for k in range(1, kmer_words))
            ),
        )

    def build_signature(kmers: Column) -> Column:
        occurrence_hashes = let(
            sort_array(transform(kmers, _pack_hash_position)), _hash_occurrences
        )
        return let(
            sort_array(occurrence_hashes),
            lambda ring: _hash_kmer_tuples(kmers, ring, tuple_size, orders),
        )

    words = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN_PATTERN), 0)
    return let(let(words, hash_kmers), build_signature)


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints built with the same settings."""

    def compute_similarity(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return substring(pair[0], start, _HEX_DIGITS) == substring(
                pair[1], start, _HEX_DIGITS
            )

        starts = sequence(lit(1), length(pair[0]), lit(_HEX_DIGITS))
        return size(F.filter(starts, matches_at)) * _HEX_DIGITS / length(pair[0])

    return let(
        array(fingerprint.cast("binary"), other.cast("binary")), compute_similarity
    )


def _pack_hash_position(hashed: Column, position: Column) -> Column:
    return _unpack_hash(hashed) + position


def _unpack_hash(packed: Column) -> Column:
    return packed.bitwiseAND(~_POSITION_MASK)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(_POSITION_MASK).cast("int")


def _hash_occurrences(ordered: Column) -> Column:
    """Hash each sorted k-mer with its occurrence number (its offset from the first equal k-mer)."""

    def rehash_all(lower_bound: Search) -> Column:
        def rehash(packed: Column, i: Column) -> Column:
            kmer = _unpack_hash(packed)
            occurrence = when(
                get(ordered, i - 1) >= kmer, i - lower_bound(kmer)
            ).otherwise(0)
            return _pack_hash_position(
                xxhash64(kmer, occurrence), _unpack_position(packed)
            )

        return transform(ordered, rehash)

    return with_binary_search(ordered, rehash_all)


def _hash_kmer_tuples(
    kmers: Column, ring: Column, tuple_size: int, orders: int
) -> Column:
    """At evenly spaced points on the ring, hash the next `tuple_size` k-mers in text order."""

    def hash_tuple(start: Column) -> Column:
        ring_indices = (try_mod(start + k, size(ring)) for k in range(tuple_size))
        positions = sort_array(
            array(*(_unpack_position(get(ring, index)) for index in ring_indices))
        )
        hashed = xxhash64(transform(positions, lambda position: get(kmers, position)))
        return lpad(
            F.hex(shiftrightunsigned(hashed, 64 - 4 * _HEX_DIGITS)), _HEX_DIGITS, "0"
        )

    points = array(
        *(lit((order << 64) // orders - (1 << 63)) for order in range(orders))
    )
    starts = with_binary_search(
        ring, lambda lower_bound: transform(points, lower_bound)
    )
    return lower(array_join(transform(starts, hash_tuple), ""))
