"""An exact Jaccard self-join on word shingles, by partitioning the universe (Deng et al., 2015).

Two similar sets differ in at most H shingles. Hash the shingles into segments and give each
segment a budget of 0, 1 or 2 differences, H + 1 in total: by the pigeonhole principle some segment
is under budget. A set therefore finds all its matches by probing the segments with budget 1
exactly, and those with budget 2 also with one shingle deleted on either side. Each set allocates
its budget to the shortest posting lists, which avoids shingles that many documents share.

The join has four steps:

1. Deduplicate equal sets into one node, and prune nodes with more than H unique segments.
2. Index the remaining nodes' segments and one-deletion neighbourhoods, and select their probes.
3. Assign each node to the cluster (``circle``) of the smallest node it shares a probed posting list
   with. Nodes that share a list are grouped by cluster pair, so node pairs are never enumerated.
4. Split cluster pairs into blocks of bounded size and verify block pairs on their actual words.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from depotcast.llm.components import connected_components, min_reachable_nodes
from depotcast.llm.tables import (
    broadcast_if_small,
    doc_id_sort_key,
    row_key,
    materialise,
    select_texts,
    unique_column_name,
)
from depotcast.llm.words import (
    hash_windows,
    hash_words,
    splitmix64_mix,
    pack_binary_array,
    mark_run_starts,
    slices,
    split_words,
    find_ngram_windows,
    words_to_binary_array,
)

_PLACEMENTS_TYPE = pa.list_(
    pa.struct(
        {"band": pa.int32(), "distance": pa.int32(), "signatures": pa.list_(pa.int64())}
    )
)
_PROFILE_SCHEMA = (
    "doc_id long, key string, n_shingles long, digest binary, "
    "placements array<struct<band: int, distance: int, signatures: array<long>>>"
)
_INDEX_ENTRY_SCHEMA = (
    "node long, spare long, segment long, signature long, whole boolean, shingles long"
)
_POSTING_LIST_KEY = ["signature", "whole"]
_CLUSTER_PAIR_KEY = ["low_circle", "high_circle"]
# A signature takes about ten times more space in an aggregation than its source does in a file.
_SPLIT_FACTOR = 4
_SHINGLES_PER_SLOT = 512
_LARGE_TILE_SHINGLES = 50_000
_MATRIX_COLUMNS = 4096

Batches = Iterator[pa.RecordBatch]


class ShinglePartitioner:
    """Builds shingle sets from texts and partitions them into segments according to their size."""

    def __init__(self, width: int, threshold: float) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )
        self.width = width
        self.shared, self.of = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted hashes."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_words(words)
        windows = hash_windows(hashes, self.width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.width:
                sorted_hashes = np.sort(windows[start : end - self.width + 1])
                yield sorted_hashes[mark_run_starts(sorted_hashes)]
            else:
                shingles = (
                    [xxhash.xxh3_64_intdigest(hashes[start:end])] if start < end else []
                )
                yield np.array(shingles, np.uint64)

    def max_distance(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between two matching sets of these sizes."""
        return (size + other_size) * (self.of - self.shared) // (self.of + self.shared)

    @staticmethod
    def band(size: int) -> int:
        """Return the size band. Each spans a factor of sqrt(2); a pair uses its larger set's."""
        return (size * size).bit_length()

    @staticmethod
    def largest_in(band: int) -> int:
        """Return the largest set size in a band."""
        return math.isqrt(2**band - 1)

    def reach(self, size: int) -> dict[int, int]:
        """Map each band where a set may have a non-identical match to its maximum distance."""
        max_size = size * self.of // self.shared
        bands = range(self.band(size), self.band(max_size) + 1)
        distances = (
            self.max_distance(size, min(max_size, self.largest_in(b))) for b in bands
        )
        return {band: distance for band, distance in zip(bands, distances) if distance}

    def divide(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment and each segment's signature.

        A signature is the hash of the band and segment number plus the segment's shingle hashes.
        There are slightly more than H + 1 segments, so that frequent ones can be skipped.
        """
        max_size = self.largest_in(band)
        n_segments = (self.max_distance(max_size, max_size) + 1) * 9 // 8 + 2
        segments = (shingles % n_segments).astype(np.int64)
        signatures = splitmix64_mix(
            np.arange(n_segments, dtype=np.uint64) + (band << 40)
        )
        np.add.at(signatures, segments, shingles)
        return segments, signatures


def jaccard_join(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 512
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every document.

    A document's set holds its distinct n-grams of `width` words, with A-Z lowercased; a shorter
    text is one shingle. Two documents are linked if their Jaccard similarity is at least
    `threshold`. ``component_id`` is the smallest id in the connected component, or null if all its
    ids are null. A text without words has no links, and duplicate rows link to each other.

    A task compares two blocks of about `block_size` sets. Equal sets need no comparisons, but
    counting the links in a group of distinct sets takes one task per pair of its blocks.
    """
    linked = _link_documents(
        documents, ShinglePartitioner(width, threshold), block_size, count_links=True
    )
    labels = materialise(
        linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    return linked.join(labels, "component").select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8, block_size: int = 512
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, with all its columns.

    Null ids sort last, and rows with the same id and text are deduplicated. Links are not counted,
    so sets already known to be connected are not compared, and a group of near-duplicates takes
    linear time.
    """
    linked = _link_documents(
        documents, ShinglePartitioner(width, threshold), block_size, count_links=False
    )
    key_col = unique_column_name(documents, "key")
    first_key = F.min(struct(doc_id_sort_key(), "key"))["key"]
    canonical_keys = linked.groupBy("component").agg(first_key.alias(key_col))
    keyed = documents.withColumn(key_col, row_key())
    return (
        keyed.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _link_documents(
    documents: DataFrame, rule: ShinglePartitioner, block_size: int, count_links: bool
) -> DataFrame:
    texts = select_texts(documents, row_key().alias("key"))
    profiles = materialise(
        texts.mapInArrow(partial(_profile_batches, rule), _PROFILE_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    nodes = materialise(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
    )
    candidate_keys = broadcast_if_small(
        materialise(_find_candidates(profiles, nodes), _SPLIT_FACTOR)
    )
    candidates = materialise(texts.join(candidate_keys, "key").dropDuplicates(["key"]))
    verify = _verify_all if count_links else _verify_until_connected
    links = verify(
        candidates,
        _assign_cluster_pairs(_build_inverted_index(candidates, rule)),
        rule,
        block_size,
    )
    components = connected_components(links)
    degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    node_stats = materialise(
        nodes.join(components, "node", "left").join(degrees, "node", "left")
    )
    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    return profiles.join(node_stats, "digest", "left").select(
        "doc_id",
        "key",
        "n_shingles",
        coalesce("component", "node", "row").alias("component"),
        coalesce(n_links, lit(0)).alias("n_links"),
    )


def _profile_batches(rule: ShinglePartitioner, batches: Batches) -> Batches:
    for batch in slices(batches):
        shingle_sets = list(rule.shingle_sets(batch["text"]))
        placements = [
            [
                (band, distance, rule.divide(shingles, band)[1].view(np.int64))
                for band, distance in rule.reach(len(shingles)).items()
            ]
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "placements": pa.array(placements, _PLACEMENTS_TYPE),
            }
        )


def _find_candidates(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes with too few unique segments to be pruned, and the bands affected."""
    placements = profiles.select("*", col("row").alias("node"), inline("placements"))
    set_hash = xxhash64("digest").alias("owner")
    unique_counts = (
        placements.select("node", "band", set_hash, "signatures")
        .withColumn("signature", explode("signatures"))
        .groupBy("signature")
        .agg(
            F.min("node").alias("node"),
            F.min("band").alias("band"),
            (F.min("owner") == F.max("owner")).alias("alone"),
        )
        .filter("alone")
        .groupBy("node", "band")
        .agg(count("*").alias("unshared"))
    )
    return (
        placements.join(unique_counts, ["node", "band"], "left")
        .filter(coalesce("unshared", lit(0)) <= col("distance"))
        .join(nodes.drop("digest"), "node")
        .groupBy("node", "key", "n_shingles", "copies")
        .agg(collect_list("band").alias("bands"))
    )


def _generate_index_entries(rule: ShinglePartitioner, batches: Batches) -> Batches:
    """Yield index entries for whole segments and their one-deletion variants.

    ``spare`` is -1 in bands where the set is indexed but does not probe.
    """
    for batch in slices(batches):
        entries = []
        node_bands = zip(batch["node"].to_pylist(), batch["bands"].to_pylist())
        for (node, bands), shingles in zip(
            node_bands, rule.shingle_sets(batch["text"])
        ):
            size = len(shingles)
            for band in bands:
                segments, signatures = rule.divide(shingles, band)
                n_segments = len(signatures)
                segment_sizes = np.bincount(segments, minlength=n_segments)
                n_skippable = 2 * n_segments - rule.max_distance(size, size) - 1
                entries.append(
                    (
                        np.full(n_segments + size, node),
                        np.full(
                            n_segments + size,
                            n_skippable if band == rule.band(size) else -1,
                        ),
                        np.append(np.arange(n_segments), segments),
                        np.append(signatures, signatures[segments] - shingles).view(
                            np.int64
                        ),
                        np.arange(n_segments + size) < n_segments,
                        np.append(segment_sizes, segment_sizes[segments] - 1),
                    )
                )
        names = ["node", "spare", "segment", "signature", "whole", "shingles"]
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*entries)], names=names
        )


def _build_inverted_index(suspects: DataFrame, rule: ShinglePartitioner) -> DataFrame:
    """Return the entries another node could match, with their signature's posting list lengths."""
    entries = suspects.select("node", "bands", "text").mapInArrow(
        partial(_generate_index_entries, rule), _INDEX_ENTRY_SCHEMA
    )
    n_whole = col("wholes")
    n_deletions = col("deletions")
    list_lengths = materialise(
        entries.groupBy("signature")
        .agg(
            count_if("whole").alias("wholes"),
            count_if(~col("whole")).alias("deletions"),
        )
        .filter((n_whole > 0) & (n_whole + n_deletions > 1)),
        _SPLIT_FACTOR,
    )
    return materialise(entries.join(list_lengths, "signature"))


def _select_probe_lists(index: DataFrame) -> DataFrame:
    """Select the posting lists each node must probe, skipping its ``spare`` costliest steps.

    A segment has two probe steps. The first finds equal segments; the second, which requires the
    first, finds those that differ by one shingle. A step costs the length of its lists, with a
    penalty for signatures covering very few shingles: those lists hold false positives rather than
    the same true matches.
    """
    is_whole = col("whole")
    n_whole = col("wholes")
    weight = 1 + 16 / F.pow(4, "shingles")
    exact_cost = weight * when(is_whole, n_whole - 1).otherwise(0)
    deletion_cost = weight * when(is_whole, col("deletions")).otherwise(n_whole)

    def build_step(
        depth: int, cost: Column, length: Column, probe_whole: Column
    ) -> Column:
        keys = collect_list(
            when(length > 0, struct("signature", probe_whole.alias("whole")))
        )
        return struct(
            lit(depth).alias("depth"), cost.alias("price"), keys.alias("lists")
        )

    steps = array(
        build_step(1, F.sum(exact_cost), exact_cost, is_whole),
        build_step(
            2, F.sum(exact_cost) + F.sum(deletion_cost), deletion_cost, ~is_whole
        ),
    )
    cost_window = Window.partitionBy("node").orderBy(
        desc("price"), "segment", desc("depth")
    )
    return (
        index.repartition("node")
        .groupBy("node", "segment", "spare")
        .agg(steps.alias("steps"))
        .select("node", "segment", "spare", inline("steps"))
        .withColumn("rank", row_number().over(cost_window))
        .filter(col("rank") > col("spare"))
        .select("node", inline("lists"))
    )


def _assign_cluster_pairs(index: DataFrame) -> DataFrame:
    """Assign nodes to cluster pairs, flagging those on the ``second`` side.

    For two different clusters, each cluster is one side. For a cluster paired with itself, the
    second side is the nodes that do not probe. In both cases, nodes on the second side need not be
    compared with each other.
    """
    probes = materialise(_select_probe_lists(index.filter(col("spare") >= 0)))
    postings = probes.withColumn("waits", lit(False)).unionByName(
        index.select(*probes.columns, lit(True).alias("waits"))
    )
    min_nodes = materialise(
        postings.groupBy(_POSTING_LIST_KEY)
        .agg(F.min("node").alias("hub"), F.min("waits").alias("unused"))
        .filter(~col("unused"))
        .drop("unused")
    )
    window = Window.partitionBy("node")
    node_cols = {
        "circle": F.min("hub").over(window),
        "waits": F.min("waits").over(window),
    }
    members = materialise(
        postings.join(min_nodes, _POSTING_LIST_KEY).withColumns(node_cols)
    )
    list_clusters = materialise(
        members.select(*_POSTING_LIST_KEY, col("circle").alias("met")).distinct()
    )
    cluster, other = col("circle"), col("met")
    return materialise(
        members.join(list_clusters, _POSTING_LIST_KEY)
        .select(
            "node",
            least(cluster, other).alias("low_circle"),
            greatest(cluster, other).alias("high_circle"),
            when(cluster == other, col("waits"))
            .otherwise(cluster > other)
            .alias("second"),
        )
        .distinct()
    )


def _is_same_cluster() -> Column:
    return col("low_circle") == col("high_circle")


def _assign_blocks(
    suspects: DataFrame, meetings: DataFrame, block_size: int
) -> DataFrame:
    """Hash each cluster pair's nodes into blocks, numbering the first side's blocks first.

    Large sets count as multiple slots towards `block_size`.
    """
    is_second = col("second")
    n_first = col("firsts")
    slots = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1))
    block_fraction = least(slots / block_size, lit(1))
    block_counts = materialise(
        meetings.join(suspects.select("node", "n_shingles"), "node")
        .groupBy(_CLUSTER_PAIR_KEY)
        .agg(
            ceil(F.sum(when(is_second, 0).otherwise(block_fraction))).alias("firsts"),
            ceil(F.sum(when(is_second, block_fraction).otherwise(0))).alias("seconds"),
            F.min("node").alias("smallest"),
        )
        .filter(n_first > 0)
    )
    node_hash = xxhash64("node")
    block = when(is_second, n_first + pmod(node_hash, "seconds")).otherwise(
        pmod(node_hash, n_first)
    )
    return meetings.join(block_counts, _CLUSTER_PAIR_KEY).withColumn("block", block)


def _verify_all(
    suspects: DataFrame, meetings: DataFrame, rule: ShinglePartitioner, block_size: int
) -> DataFrame:
    is_second = col("second")
    n_first = col("firsts")
    start = when(is_second | _is_same_cluster(), 0).otherwise(n_first)
    stop = when(is_second, n_first).otherwise(n_first + col("seconds"))
    blocked = suspects.join(_assign_blocks(suspects, meetings, block_size), "node")
    return _verify_tiles(
        blocked.withColumn("partner", explode(sequence(start, stop - 1))), rule
    )


def _verify_until_connected(
    suspects: DataFrame, meetings: DataFrame, rule: ShinglePartitioner, block_size: int
) -> DataFrame:
    """Verify candidates in two passes, skipping pairs already known to be connected.

    The first pass verifies each block of a large cluster separately, with the smallest node
    replicated to every block. Nodes connected to it then form the cluster's second side. The rest,
    including non-probing nodes, form the first, so only pairs already connected are skipped.
    """
    probing_nodes = meetings.filter(_is_same_cluster() & ~col("second"))
    multi_block = _assign_blocks(suspects, probing_nodes, block_size).filter(
        col("firsts") > 1
    )
    if multi_block.isEmpty():
        return _verify_all(suspects, meetings, rule, block_size)
    all_blocks = sequence(lit(0), col("firsts") - 1)
    block_ids = when(col("node") == col("smallest"), all_blocks).otherwise(
        array("block")
    )
    tiles = suspects.join(multi_block, "node").withColumn("block", explode(block_ids))
    block_links = _verify_tiles(tiles.withColumn("partner", col("block")), rule)
    connectivity = (
        block_links.join(multi_block, "node")
        .groupBy("node")
        .agg(bool_or(col("other") == col("smallest")).alias("settled"))
    )
    large_clusters = multi_block.select(
        *_CLUSTER_PAIR_KEY, lit(True).alias("crowded")
    ).distinct()
    side = when(col("crowded"), col("settled").eqNullSafe(True)).otherwise(
        col("second")
    )
    remaining = (
        meetings.join(large_clusters, _CLUSTER_PAIR_KEY, "left")
        .join(connectivity, "node", "left")
        .select("node", *_CLUSTER_PAIR_KEY, side.alias("second"))
    )
    return block_links.unionByName(
        _verify_all(suspects, materialise(remaining), rule, block_size)
    )


def _verify_tiles(tiles: DataFrame, rule: ShinglePartitioner) -> DataFrame:
    low = least("block", "partner")
    high = greatest("block", "partner")
    required_cols = [
        *_CLUSTER_PAIR_KEY,
        "block",
        "node",
        "n_shingles",
        "copies",
        "text",
    ]
    return materialise(
        tiles.select(*required_cols, low.alias("low"), high.alias("high"))
        .groupBy(*_CLUSTER_PAIR_KEY, "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(rule, tile),
            "node long, other long, partners long",
        )
    )


def _verify_tile(rule: ShinglePartitioner, tile: pa.Table) -> pa.Table:
    """Return each node's smallest reachable node and number of linked rows within the tile."""
    tile = tile.sort_by("node")
    block, nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("block", "node", "n_shingles", "copies")
    )
    rows, columns = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlap = _count_shared_shingles(
        tile["text"].combine_chunks(), rule.width, rows, columns
    )
    union = sizes[rows, None] + sizes[columns] - overlap
    row_idx, col_idx = np.nonzero(rule.of * overlap >= rule.shared * union)
    left, right = rows[row_idx], columns[col_idx]
    is_unique_pair = (block[left] != block[right]) | (left < right)
    left = left[is_unique_pair]
    right = right[is_unique_pair]
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, np.append(left, right), copies[np.append(right, left)])
    roots = nodes[min_reachable_nodes(len(nodes), left, right)]
    return pa.table({"node": nodes, "other": roots, "partners": degrees})


def _count_shared_shingles(
    texts: pa.Array, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the shingles each text in `rows` shares with each text in `columns`.

    Compares the actual words, so hash collisions cannot affect the counts.
    """
    words = split_words(pc.ascii_lower(texts))
    word_ids = words_to_binary_array(words).dictionary_encode().indices.to_numpy()
    starts, text_ids = find_ngram_windows(words.bounds, width)
    ngrams = np.column_stack([word_ids[starts + offset] for offset in range(width)])
    packed = pack_binary_array(ngrams.ravel(), np.arange(len(ngrams) + 1) * width)
    shingles = packed.dictionary_encode().indices.to_numpy()
    if len(shingles) > _LARGE_TILE_SHINGLES:
        pa.default_memory_pool().release_unused()
    is_repeated = np.bincount(shingles) > 1
    text_ids = text_ids[is_repeated[shingles]]
    shingles = shingles[is_repeated[shingles]]
    chunk_ids, offsets = np.divmod(
        np.cumsum(is_repeated)[shingles] - 1, _MATRIX_COLUMNS
    )
    order = np.argsort(chunk_ids, kind="stable")
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for indices in np.split(order, np.flatnonzero(mark_run_starts(chunk_ids[order])))[
        1:
    ]:
        incidence = np.zeros((len(texts), offsets[indices].max() + 1), np.float32)
        incidence[text_ids[indices], offsets[indices]] = 1
        overlap += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlap
