"""Tests for the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict

import pytest

from heftcast.llm import jaccard_join
from heftcast.llm.components import connected_components
from heftcast.llm.frames import ScratchStorage
from heftcast.llm.jaccard_join import (
    RegionConfig,
    SimilarityConfig,
    cluster_near_duplicates,
)
from heftcast.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpus import (
    by_id,
    documents,
    replace_random_words,
    generate_text,
    build_corpus_with_edge_cases,
)


def classes(docs_df, *configs):
    rows = by_id(cluster_near_duplicates(docs_df, *configs))
    return {doc_id: tuple(row.values())[1:] for doc_id, row in rows.items()}


def test_matches_brute_force_on_duplicates_threshold_boundary_and_edge_cases(spark):
    original = generate_text(1, 400)
    footer = generate_text(2, 60)
    words = generate_text(3, 104).split()
    texts = {
        1: original,
        2: original.replace("a", "A").replace(" ", "\t\n"),
        3: replace_random_words(original, 3, 4),
        4: replace_random_words(original, 4, 40),
        # 100, 80 and 79 shingles: 10 and 11 are exactly at the threshold; 12 connects only via 11.
        10: " ".join(words),
        11: " ".join(words[:84]),
        12: " ".join(words[:83]),
        20: "two words",
        21: "Two  WORDS",
        22: "two",
        **{30 + i: f"{generate_text(30 + i, 20)} {footer}" for i in range(8)},
    }
    docs_df, texts = build_corpus_with_edge_cases(spark, texts)
    result = classes(docs_df)
    assert result == brute_force.jaccard_classes(texts, 5, 0.8)
    assert [result[doc_id] for doc_id in (10, 11, 12)] == [
        (100, 10, 1),
        (80, 10, 2),
        (79, 10, 1),
    ]
    assert [result[doc_id][1] for doc_id in (2, 3, 4, 21, 22, 31)] == [
        1,
        1,
        4,
        20,
        22,
        31,
    ]
    assert result[9_001] == (0, 9_001, 0)


def test_recursive_partitioning_and_tiling_count_each_edge_once(
    spark, nothing_broadcast, monkeypatch
):
    words = generate_text(1, 700).split()
    original = generate_text(2, 150)
    texts = {i: " ".join(words[3 * i : 3 * i + 300]) for i in range(110)}
    texts |= {
        200 + i: replace_random_words(original, i % 35, 1 + i % 2) for i in range(50)
    }
    levels, original_locate = [], jaccard_join._locate

    def spy_locate(*args):
        levels.append(args[-1])
        return original_locate(*args)

    monkeypatch.setattr(jaccard_join, "_locate", spy_locate)
    result = classes(
        documents(spark, texts),
        SimilarityConfig(2, 0.95),
        RegionConfig(max_documents=16),
    )
    assert result == brute_force.jaccard_classes(texts, 2, 0.95)
    assert len(levels) > 1 and result[109][1] == 0


def test_empty_corpus_returns_no_clusters(spark):
    assert classes(documents(spark, [])) == {}


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (900, 900),
    ]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    roots = brute_force.components(list(adjacency), adjacency)
    with ScratchStorage(spark) as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "a long, b long"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
