from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set

from riskmart.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    fingerprint_similarity,
    cluster_by_signatures,
)
from tests.builders import get_physical_plan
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


def compute_signatures(
    *texts: str | None, spots: SpotSignatureConfig = SpotSignatureConfig()
) -> list[set]:
    return [
        set(signatures.tolist())
        for signatures in spots.sets(pa.array([text or "" for text in texts]))
    ]


def jaccard(first: set, second: set) -> float:
    return len(first & second) / len(first | second) if first or second else 1.0


def test_signature_consists_of_anchor_and_following_content_words():
    base, with_stopwords, different_tail, different_chain = compute_signatures(
        "the red fox jumps over a lazy dog",
        "THE red, and fox jumps over a lazy of dog!",
        "the red fox runs past a lazy dog",
        "the red hen jumps over a lazy dog",
    )
    assert (
        len(base) == 2
        and base == with_stopwords == different_tail
        and len(base & different_chain) == 1
    )
    first, second = compute_signatures(
        "the red fox runs far",
        "the old fox goes far",
        spots=SpotSignatureConfig(distance=2),
    )
    assert first == second


def test_signatures_are_batch_independent_and_support_lists():
    texts = [row[1] for row in make_edge_case_rows()] + [
        " | ".join(f"item{i}" for i in range(200)),
        "ends with the",
    ]
    assert compute_signatures(*texts) == [compute_signatures(text)[0] for text in texts]
    assert len(compute_signatures(texts[-2])[0]) > 15


@pytest.mark.parametrize("at_least", [0.0, 0.6])
def test_fingerprint_similarity_matches_signature_jaccard(spark, at_least):
    base = generate_text("base", 200)
    texts = [
        None,
        "",
        "?",
        "x",
        base,
        base[:300],
        *(mutate_text(base, seed, 8 * seed) for seed in range(6)),
    ]
    pairs_df = spark.createDataFrame(
        list(combinations(texts, 2)), "first string, second string"
    )
    similarity_df = pairs_df.select(
        "*",
        fingerprint_similarity(fingerprint("first"), fingerprint("second"), at_least),
    )
    for first, second, actual in similarity_df.collect():
        expected = jaccard(*compute_signatures(first, second))
        assert actual == pytest.approx(expected if expected >= at_least else 0)


def test_long_fingerprints_are_compared_without_array_intersect(spark):
    texts = (base := generate_text("long", 20_000), base[: len(base) // 2])
    pair_df = spark.createDataFrame([texts], "first string, second string")
    similarity_df = pair_df.select(
        fingerprint_similarity(fingerprint("first"), fingerprint("second"))
    )
    assert similarity_df.collect() == [(jaccard(*compute_signatures(*texts)),)]
    assert "array_intersect" not in get_physical_plan(similarity_df)


def test_equal_texts_have_equal_fingerprints(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows() * 2))
    fingerprint_rows = (
        docs.groupBy("text")
        .agg(collect_set(fingerprint("text")).alias("prints"))
        .collect()
    )
    assert all(
        len(row.prints) == 1 and (row.prints == [""]) == (not (row.text or "").strip())
        for row in fingerprint_rows
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_partitioning_and_pruning_preserve_all_matches(spark, threshold):
    base_texts = [generate_text(seed, 30 + 25 * seed) for seed in range(6)]
    texts = [
        mutate_text(base, seed, seed)[: len(base) * (20 - seed) // 20]
        for base in base_texts
        for seed in range(12)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    signatures = compute_signatures(*(row[1] for row in rows))
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if jaccard(signatures[a], signatures[b]) >= threshold
    ]
    components = find_connected_components(len(rows), edges)
    expected = [
        (row[0], min_doc_id(rows, members), len(members))
        for row, members in zip(rows, components, strict=True)
    ]
    assert to_multiset(
        cluster_by_signatures(
            with_conflicting_columns(documents(spark, rows)), threshold
        )
    ) == to_multiset(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_signatures(documents(spark, [])).collect() == []
