"""Test the Jaccard similarity join and its building blocks against brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from payloom.arrays import RaggedArray, lengths_to_offsets
from payloom.llm import voronoi
from payloom.llm.components import connected_components
from payloom.llm.jaccard_join import JaccardJoin, JaccardSettings
from payloom.llm.regions import BOTH, RegionSplitter
from payloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    index_by_id,
    make_documents,
    with_edge_cases,
)

JACCARD_THRESHOLD = Fraction(3, 4)


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(1)
    original = generator.text(120)
    long_text = generator.text(30_000)
    passage = generator.text(80)
    edit_chain = [generator.text(100)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *[original] * 30,
        *(generator.edited(original, 1 + i % 3) for i in range(40)),
        *(f"{passage} {generator.text(4 + 3 * i)}" for i in range(15)),
        *(generator.text(50) for _ in range(20)),
        long_text,
        generator.edited(long_text, 300),
        "a b c d e f g h",
        "A B C D E F G",
        "a b c d e f g h i j",
    ]
    ids = Random(0).sample(range(-(2**40), 2**40), len(corpus))
    return dict(zip(ids, corpus))


def make_clustered_sets(num_clusters, cluster_size):
    rng = Random(5)
    return [
        set(rng.sample(range(100 * cluster, 100 * cluster + 40), rng.randint(31, 39)))
        for cluster in range(num_clusters)
        for _ in range(cluster_size)
    ]


def find_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]


def test_groups_and_link_counts_match_brute_force_on_edge_cases(spark, texts):
    groups = JaccardJoin.of(with_edge_cases(make_documents(spark, texts))).groups()
    assert index_by_id(groups) == brute_force.groups(texts)


def test_oversized_regions_produce_each_link_exactly_once(spark, texts, no_broadcasts):
    settings = JaccardSettings(width=3, similarity=0.8, pivots=3, region_documents=12)
    join = JaccardJoin.of(make_documents(spark, texts), settings)
    representatives = {row.representative for row in join.membership.collect()}
    expected = brute_force.links(
        {doc_id: texts[doc_id] for doc_id in representatives}, 80, 3
    )
    assert sorted(join.links().collect()) == sorted(
        (*pair, s) for pair, s in expected.items()
    )


def test_dense_near_duplicate_group_is_counted_without_pairwise_comparison(spark):
    generator = TextGenerator(2)
    template = generator.text(100)
    texts = [f"{template} serial {i % 300}" for i in range(330)]
    texts = dict(
        enumerate([*texts, *(generator.edited(template, edits) for edits in (2, 3, 4))])
    )
    join = JaccardJoin.of(
        make_documents(spark, texts), JaccardSettings(region_documents=20)
    )
    assert index_by_id(join.groups()) == brute_force.groups(texts)
    assert (
        join.settings.splitter.split(join.members, lit(True)).to_compare.count() < 1500
    )


def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, no_broadcasts, many_partitions
):
    generator = TextGenerator(6)
    texts = [generator.text(12)] * 2000 + [generator.text(12) for _ in range(2000)]
    membership = JaccardJoin.of(make_documents(spark, texts)).membership
    hot_key_df = membership.withColumn("task", spark_partition_id()).where(
        "representative = 0"
    )
    partition_sizes = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 500


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin.of(make_documents(spark, [])).groups().collect() == []


def test_pivot_pruning_within_task_finds_each_pair_once(monkeypatch):
    sets = make_clustered_sets(12, 25)
    pair_counts = []
    original_compare = voronoi._compare

    def compare_spy(rows, region, threshold):
        pair_counts.append(region.pairs)
        return original_compare(rows, region, threshold)

    monkeypatch.setattr(voronoi, "_compare", compare_spy)
    rows = RaggedArray(
        np.concatenate(list(map(sorted, sets))),
        lengths_to_offsets(list(map(len, sets))),
    )
    region = voronoi.Region(np.arange(len(sets)))
    links = voronoi.join_region(rows, region, JACCARD_THRESHOLD, 8)
    assert sorted(
        map(tuple, np.sort([links.left, links.right], axis=0).T)
    ) == find_similar_pairs(sets)
    assert sum(pair_counts) < region.pairs / 2


def test_pivot_pruning_across_tasks_assigns_each_pair_to_one_region(spark):
    sets = make_clustered_sets(4, 20)
    rows = [
        (0, BOTH, i, np.array(sorted(s), np.uint64).tobytes())
        for i, s in enumerate(sets)
    ]
    members = create_small_df(
        spark, rows, "region bigint, side int, doc_id bigint, shingles binary"
    )
    regions = {}
    split = RegionSplitter(JACCARD_THRESHOLD, 8, 24, 10**6).split(members, lit(False))
    for row in split.to_compare.collect():
        regions.setdefault(row.region, []).append(row)
    candidate_pairs = [
        tuple(sorted((left.doc_id, right.doc_id)))
        for region in regions.values()
        for left, right in combinations(region, 2)
        if left.side == BOTH or left.side != right.side
    ]
    assert len(candidate_pairs) == len(set(candidate_pairs)) < 0.75 * 80 * 79 / 2
    assert set(find_similar_pairs(sets)) <= set(candidate_pairs)


def test_connected_components_of_path_and_star_graphs(spark, many_partitions):
    edges = [
        *pairwise(range(40)),
        *((leaf, 500) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == brute_force.components(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )


def test_salting_hub_nodes_preserves_connected_components(spark, no_broadcasts):
    edges = [*((leaf, 500) for leaf in range(100, 200)), (1, 2)]
    actual = dict(
        connected_components(
            create_small_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == {**dict.fromkeys([*range(100, 200), 500], 100), 1: 1, 2: 1}
