"""Tests that the partition-based Jaccard join matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from depotcast.llm.components import connected_components, min_reachable_nodes
from depotcast.llm.jaccard import ShinglePartitioner, drop_near_duplicates, jaccard_join
from tests.llm.corpora import (
    TextGenerator,
    ascii_lower,
    documents,
    table,
    to_sorted_tuples,
    words_of,
)


def shingles(text, width):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for member in merged:
            components[member] = merged
    return components


def brute_force_clusters(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if left
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    ]
    components = find_connected_components(len(sets), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(sets))
    return [(n, len(sets[n]), min(components[n]), degrees[n]) for n in range(len(sets))]


@pytest.fixture(scope="module")
def texts():
    """Near-duplicates of many lengths around the threshold, with chains and shared passages."""
    generator = TextGenerator(5)
    texts = [
        None,
        "",
        " \n",
        None,
        "One two",
        "one  TWO",
        "one",
        "É a",
        "é a",
        "x " * 50,
        "x " * 9,
    ]
    for length in (6, 9, 12, 17, 25, 36, 50, 70, 100, 140, 200, 3000):
        original = generator.text(length)
        texts += [original, original.upper(), original]
        texts += [
            generator.edited(original, generator.randint(1, length // 25 + 1))
            for _ in range(8)
        ]
        texts += [
            f"{original} {generator.text(max(length // divisor, 1))}"
            for divisor in (4, 5, 6, 7)
        ]
    chained_text, passage, template = (
        generator.text(120),
        generator.text(60),
        generator.text(150),
    )
    texts += [chained_text := generator.edited(chained_text, 2) for _ in range(25)]
    texts += [
        f"{passage} {generator.text(generator.randint(1, 12))}" for _ in range(40)
    ]
    texts += [generator.edited(template, generator.randint(0, 5)) for _ in range(60)]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold, block_size", [(4, 0.85, 512), (2, 0.5, 16)])
def test_components_and_degrees_match_brute_force(
    spark, texts, width, threshold, block_size
):
    joined_df = jaccard_join(documents(spark, texts), width, threshold, block_size)
    assert sorted(map(tuple, joined_df.collect())) == brute_force_clusters(
        texts, width, threshold
    )


def test_keeps_min_id_per_component(spark, texts):
    source_df = documents(spark, texts)
    deduped_df = drop_near_duplicates(
        source_df.union(source_df.filter("length(text) > 500")), block_size=8
    )
    assert deduped_df.schema == source_df.schema
    expected = sorted({row[2] for row in brute_force_clusters(texts, 5, 0.8)})
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected


def test_near_duplicate_in_lower_band_joins_multi_block_group(spark):
    words = [f"w{i}" for i in range(96)]
    texts = [" ".join([*words, f"ending{i}"]) for i in range(30)]
    texts.append(" ".join(words[:94]))
    longer_band, shorter_band = (
        ShinglePartitioner.band(len(shingles(text, 5))) for text in texts[-2:]
    )
    assert shorter_band < longer_band
    deduped_df = drop_near_duplicates(documents(spark, texts), block_size=8)
    expected = sorted({row[2] for row in brute_force_clusters(texts, 5, 0.8)})
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected == [0]


def test_handles_exact_threshold_duplicates_and_null_ids(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rows = [(1, make_text("a", 20)), (2, make_text("a", 17)), (3, make_text("b", 20))]
    rows += [
        (4, make_text("b", 16)),
        (5, "c"),
        (5, "c"),
        (5, "d"),
        (None, "d"),
        (None, "e"),
    ]
    expected = [(1, 20, 1, 1), (2, 17, 1, 1), (3, 20, 3, 0), (4, 16, 4, 0)]
    expected += [*[(5, 1, 5, 1)] * 3, (None, 1, 5, 1), (None, 1, None, 0)]
    assert to_sorted_tuples(
        jaccard_join(documents(spark, rows), 1, 0.85).collect()
    ) == to_sorted_tuples(expected)


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.95])
def test_compatible_set_sizes_share_a_band_with_enough_segments(threshold):
    partitioner = ShinglePartitioner(1, threshold)
    for larger in range(1, 200):
        band = partitioner.band(larger)
        num_segments = len(
            partitioner.divide(np.arange(larger, dtype=np.uint64), band)[1]
        )
        for smaller in range(1, larger + 1):
            distance = partitioner.max_distance(smaller, larger)
            if distance and smaller * partitioner.of >= larger * partitioner.shared:
                assert distance <= min(
                    partitioner.reach(smaller)[band], partitioner.reach(larger)[band]
                )
                assert distance < num_segments


def test_contraction_finds_components_when_graph_exceeds_task_limit(spark):
    generator = TextGenerator(6)
    path = generator.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(101, 160)),
        (170, 170),
    ]
    edges += [tuple(generator.sample(range(200, 300), 2)) for _ in range(60)]
    component_ids = [
        min(component) for component in find_connected_components(300, edges)
    ]
    assert min_reachable_nodes(300, *np.array(edges).T).tolist() == component_ids
    components_df = connected_components(
        table(spark, edges, "node long, other long"), task_edges=45
    )
    connected_nodes = sorted({node for edge in edges for node in edge} - {170})
    assert sorted(map(tuple, components_df.collect())) == [
        (node, component_ids[node]) for node in connected_nodes
    ]
