from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm import queries
from riskmart.llm.mixing import compute_capped_targets, mix_sources, permute_indices
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

WEIGHTS = {"big": 1, "middle": 3, "small": 3, None: 1}


def reference_capped_allocation(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[source] for source in capped)
        uncapped_weight = sum(
            weight for source, weight in enumerate(weights) if source not in capped
        )
        targets = [
            3 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {
                source
                for source, size in enumerate(sizes)
                if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= over_cap


def make_numbered_word_rows() -> list[tuple]:
    sources = (
        ["big"] * 150 + ["middle"] * 50 + ["small"] * 4 + [None] * 20 + ["unwanted"] * 5
    )
    return [
        (n, " ".join(f"w{n}.{i}" for i in range(n * 7 % 40)), "en", source)
        for n, source in enumerate(sources)
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 3)), min_size=1, max_size=8)
)
def test_capped_targets_match_reference_allocation(sources):
    sizes, weights = zip(*sources, strict=True)
    targets = compute_capped_targets(sizes, weights, sum(sizes), 3)
    assert list(map(float, targets)) == pytest.approx(
        reference_capped_allocation(sizes, weights)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_indices_are_permuted(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 99)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or np.mean(first == second) < 0.3


def test_sampled_word_counts_match_source_targets(spark, corpus_dir, corpus_rows):
    actual = queries.source_mixture(spark, corpus_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (row[0], len(row[1].encode().split())) for row in corpus_rows
    )
    sources = sorted({row.source for row in actual})
    sizes = [
        sum(row.size for row in actual if row.source == source) for source in sources
    ]
    for source, size, target in zip(
        sources,
        sizes,
        reference_capped_allocation(sizes, ([1, 2, 3] * 7)[:20]),
        strict=True,
    ):
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(
            target // size * row.size <= row.taken <= -(-target // size) * row.size
            for row in source_rows
        )


def test_shards_contain_contiguous_blocks_from_mixed_sources(spark):
    rows = make_numbered_word_rows()
    mixtures = [
        mix_sources(
            documents(spark, rows, partitions),
            WEIGHTS,
            block_words=8,
            shard_blocks=64,
            seed=seed,
        )
        for partitions, seed in ((1, 0), (5, 0), (5, 1))
    ]
    assert (
        to_multiset(mixtures[0].spans)
        == to_multiset(mixtures[1].spans)
        != to_multiset(mixtures[2].spans)
    )
    block_sizes = Counter()
    block_counts = defaultdict(Counter)
    for span in sorted(mixtures[0].spans.collect(), key=lambda span: span.offset):
        assert span.offset == block_sizes[span.shard, span.slot]
        block_sizes[span.shard, span.slot] += span.n_words
        block_counts[span.shard][span.source] += span.offset == 0
    assert sorted(64 * shard + slot for shard, slot in block_sizes) == list(
        range(len(block_sizes))
    )
    assert max(block_sizes.values()) == 8 and sum(
        size < 8 for size in block_sizes.values()
    ) <= 3 * len(WEIGHTS)
    middle_counts = [
        block_counts[shard]["middle"] for shard in range(len(block_sizes) // 64)
    ]
    assert len(set(middle_counts)) > 1 and all(
        15 < count < 55 for count in middle_counts
    )


def test_passages_contain_exactly_the_sampled_words(spark):
    docs = with_conflicting_columns(documents(spark, make_numbered_word_rows()))
    mixture = mix_sources(docs, WEIGHTS, block_words=8, shard_blocks=64)
    passages = mixture.passages(docs)
    assert passages.columns == docs.columns
    spans = mixture.spans.collect()
    texts = {row[0]: row[1] for row in make_numbered_word_rows()}
    expected = Counter(
        f"w{span.doc.doc_id}.{span.first_word + i}"
        for span in spans
        for i in range(span.n_words)
    )
    assert (
        Counter(word for row in passages.collect() for word in row.text.split())
        == expected
    )
    assert all(row.text in texts[row.doc_id] for row in passages.collect())
    assert to_multiset(passages.filter("source = 'small'")) == to_multiset(
        docs.filter("source = 'small' AND text != ''").collect() * 3
    )
    assert (
        max(expected.values()) == 3 and passages.filter("source = 'unwanted'").isEmpty()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, [*make_edge_case_rows(), (1, "", "en", "wordless")])
    mixture = mix_sources(docs, queries.cyclic_weights)
    actual = mixture.words_taken().collect()
    assert len(actual) == docs.count() and all(
        0 <= row.taken <= 3 * row.size for row in actual
    )
    assert {row.taken for row in actual if row.source is None} == {270}
    total_words = sum(row.size for row in actual)
    assert sum(row.taken for row in actual) == total_words
    assert (
        sum(len(row.text.encode().split()) for row in mixture.passages(docs).collect())
        == total_words
    )
    for rows in ([], [(1, None)]):
        mixture = mix_sources(documents(spark, rows), queries.cyclic_weights)
        assert (
            mixture.words_taken().count() == len(rows)
            and mixture.passages(documents(spark, rows)).isEmpty()
        )
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(docs, {}, max_sources=2)
