import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskmart.llm import neighbourhoods, queries
from riskmart.llm.components import connected_components
from riskmart.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    to_multiset,
    find_connected_components,
    documents,
    mutate_text,
    min_doc_id,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    rows, threshold: float = 0.8, width: int = 5
) -> list[tuple]:
    tokenized_docs = [(row[1] or "").lower().encode().split() for row in rows]
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        for tokens in tokenized_docs
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if min(len(a), len(b)) / max(len(a), len(b)) >= threshold
        and (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(len(rows), edges)
    return [
        (row[0], min_doc_id(rows, components[i]), len(components[i]), degrees[i])
        for i, row in enumerate(rows)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build a cluster near the threshold, a chain with dissimilar ends, duplicates, and a pair at exactly 0.8 Jaccard."""
    base = generate_text("base", 150)
    chain = [generate_text("chain", 120)]
    for seed in range(25):
        chain.append(mutate_text(chain[-1], seed, 2))
    texts = (
        [mutate_text(base, seed, seed % 4) for seed in range(70)]
        + chain
        + [generate_text(seed, 60) for seed in range(30)]
    )
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "A  B c",
        "a b\nc",
        "a b d",
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize("block_documents", [5, 256])
def test_counts_each_edge_once_regardless_of_block_size(
    spark, monkeypatch, block_documents
):
    monkeypatch.setattr(neighbourhoods, "_BLOCK_DOCUMENTS", block_documents)
    rows = make_near_duplicate_rows()
    assert to_multiset(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == to_multiset(brute_force_jaccard_join(rows))


def test_large_near_duplicate_cluster_needs_no_tiles(spark, monkeypatch):
    text_expr = f"IF(id % 3 = 0, '{generate_text('hot', 100)} ' || id, repeat(md5(string(id)) || ' ', 6))"
    tiles, original_tiles = [], neighbourhoods._tiles
    monkeypatch.setattr(
        neighbourhoods,
        "_tiles",
        lambda *args: tiles.append(original_tiles(*args)) or tiles[0],
    )
    result = cluster_near_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert to_multiset(result.select("class_size", "n_links")) == {
        (1, 0): 20_000,
        (10_000, 9_999): 10_000,
    }
    assert tiles[0].isEmpty()


def test_passage_shared_by_all_documents_produces_few_candidates(spark, monkeypatch):
    unique_words_expr = (
        "array_join(transform(sequence(1, 70), n -> xxhash64(id, n)), ' ')"
    )
    members = []
    original_members = neighbourhoods._members
    monkeypatch.setattr(
        neighbourhoods,
        "_members",
        lambda *args: members.append(original_members(*args)) or members[0],
    )
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id",
        f"'{generate_text('notice', 34)} ' || {unique_words_expr} AS text",
    )
    assert cluster_near_duplicates(docs).filter("class_size = 1").count() == 10_000
    assert members[0].count() < 100


def test_lower_threshold_shortens_lsh_prefixes(spark):
    config = LSHForestConfig(threshold=0.6, shingle_words=3)
    rows = make_near_duplicate_rows()
    assert (
        config.root_depth
        < LSHForestConfig().root_depth
        < LSHForestConfig(threshold=0.95).root_depth
    )
    assert to_multiset(
        cluster_near_duplicates(documents(spark, rows), config)
    ) == to_multiset(brute_force_jaccard_join(rows, 0.6, 3))
    with pytest.raises(ValueError, match="can't reach"):
        LSHForestConfig(threshold=0.1, trees=4)


def test_prefix_collision_rate_matches_theoretical_probability():
    shingle_hashes = np.random.default_rng(0).integers(0, 2**64, (2000, 50), np.uint64)
    left_labels, right_labels = (
        LSHForestConfig().labels(list(subset), 5)
        for subset in (shingle_hashes[:, :45], shingle_hashes[:, 5:])
    )
    matches = (left_labels == right_labels).all(axis=0)
    assert matches.mean() == pytest.approx(0.8**5, abs=0.01)
    assert matches.sum(axis=0).var() == pytest.approx(
        LSHForestConfig().trees * 0.8**5 * (1 - 0.8**5), rel=0.15
    )


def test_keeps_one_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_BLOCK_DOCUMENTS", 5)
    rows = make_near_duplicate_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and not to_multiset(
        deduplicated
    ) - to_multiset(docs)
    cluster_counts = Counter()
    for _, cluster_id, size, _ in brute_force_jaccard_join(rows):
        cluster_counts[cluster_id,] += 1 / size
    assert to_multiset(deduplicated.select("doc_id")) == {
        key: round(count) for key, count in cluster_counts.items()
    }


def test_connected_components_converges_on_long_chains(spark):
    edges = (
        spark.range(300).filter("id != 150").selectExpr("id AS node", "id + 1 AS other")
    )
    components = dict(connected_components(edges).collect())
    assert {(node > 150, component) for node, component in components.items()} == {
        (False, components[0]),
        (True, components[300]),
    }
    assert len(components) == 301 and components[0] != components[300]


def test_matches_reference_on_corpus_and_handles_empty_input(
    spark, corpus_dir, corpus_rows
):
    assert to_multiset(
        queries.near_duplicate_classes(spark, corpus_dir)
    ) == to_multiset(brute_force_jaccard_join(corpus_rows))
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
