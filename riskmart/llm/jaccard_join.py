"""Join documents on the Jaccard similarity of their word shingles using a MinHash LSH forest.

Based on Bawa, Condie and Ganesan (2005). Each tree labels a document with a MinHash signature, and the sorted labels
form a prefix trie. A search starts at the leaves and shortens the matched prefix until the probability of finding
any given match reaches the target recall. Every candidate pair is then verified against the full shingle sets.

The search adapts to each document. Its stopping depth depends on the lowest similarity a match could have, and it
skips the few trees where the document's buckets are largest, such as those shared by pages with the same boilerplate.

No search goes above a known minimum depth, so the subtries below it are independent and can be distributed across
Spark tasks.
"""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskmart.llm.arrays import (
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    to_sorted_sets,
)
from riskmart.llm.neighbourhoods import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    cluster_by_similarity,
)
from riskmart.llm.tables import doc_key, drop_duplicate_docs, text_or_empty
from riskmart.llm.workers import map_chunks
from riskmart.scratch import checkpoint


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` lowercased words as 64-bit hashes.

    A text with fewer than ``width`` words produces a single shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    padded_counts = np.maximum(word_counts, width)
    padded_starts = counts_to_offsets(padded_counts)[:-1]
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = words.hashes()
    factors = mix64(np.arange(width)) | np.uint64(1)
    hashes = sum(
        padded[offset : len(padded) - width + 1 + offset] * factors[offset]
        for offset in range(width)
    )
    shingle_counts = padded_counts - width + 1
    return to_sorted_sets(
        mix64(hashes[concat_ranges(padded_starts, shingle_counts)]),
        counts_to_offsets(shingle_counts),
    )


@dataclass(frozen=True)
class LSHForestConfig:
    """Match criteria and index parameters for finding each matching pair with probability at least ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 50
    spare_trees: int = 3
    depth: int = 8

    def __post_init__(self):
        sizes = (
            self.shingle_words,
            self.depth,
            self.spare_trees + 1,
            self.trees - self.spare_trees,
        )
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and min(sizes) > 0):
            raise ValueError(f"{self} has a setting out of range")
        if not self.root_depth:
            raise ValueError(
                f"{self.trees} trees can't reach a recall of {self.recall} at {self.threshold}"
            )

    def stopping_depths(self, similarities: np.ndarray) -> np.ndarray:
        """Return the longest prefix length that meets the target recall for each similarity.

        A pair counts as found only if it shares the prefix in more than ``spare_trees`` trees.
        """
        match_prob = similarities[:, None] ** np.arange(1, self.depth + 1)
        insufficient_hits = range(self.spare_trees + 1)
        miss_prob = sum(
            comb(self.trees, n) * match_prob**n * (1 - match_prob) ** (self.trees - n)
            for n in insufficient_hits
        )
        return (1 - miss_prob >= self.recall).sum(axis=1)

    @property
    def root_depth(self) -> int:
        return int(self.stopping_depths(np.array([self.threshold]))[0])

    def weakest_links(self, sizes: np.ndarray) -> np.ndarray:
        """Return a lower bound on match similarity for each set size.

        If one extra element would drop the similarity below the threshold, only identical sets can match.
        """
        return np.where(sizes / (sizes + 1) < self.threshold, 1.0, self.threshold)

    def labels(self, sets: list[np.ndarray], depth: int) -> np.ndarray:
        """Compute MinHash values, indexed by level, tree and set."""
        shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = counts_to_offsets([len(shingle_set) for shingle_set in sets])[:-1]
        factors = mix64(np.arange(depth * self.trees)).astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(shingles)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
            for factor in factors
        ]
        return np.reshape(minhashes, (depth, self.trees, len(sets)))


def _build_trie_nodes(labels: np.ndarray) -> np.ndarray:
    """Sort each tree's labels and assign trie node ids, so that sets with the same prefix share a node."""
    order = np.broadcast_to(np.lexsort(labels[::-1]), labels.shape)
    sorted_labels = np.take_along_axis(labels, order, axis=2)
    is_new_node = np.logical_or.accumulate(
        np.diff(sorted_labels, axis=2, prepend=sorted_labels[:, :, :1]) != 0, axis=0
    )
    nodes = np.empty(labels.shape, np.int32)
    np.put_along_axis(nodes, order, np.cumsum(is_new_node, axis=2), axis=2)
    return nodes


def _sketch(chunk: pa.RecordBatch, forest: LSHForestConfig):
    """Compute each document's shingle-set digest and LSH buckets (one subtrie root per tree)."""
    sets = shingle_sets(chunk["text"], forest.shingle_words)
    roots = mix64(np.arange(forest.trees))[:, None]
    for minhashes in forest.labels(sets, forest.root_depth):
        roots = mix64(roots ^ minhashes)
    buckets = pa.FixedSizeListArray.from_arrays(
        roots.T.ravel().view(np.int64), forest.trees
    )
    return (
        chunk["doc"],
        [sha256(shingle_set).digest()[:16] for shingle_set in sets],
        buckets,
    )


def _search_forest(
    chunk: pa.RecordBatch, sets: list[np.ndarray], forest: LSHForestConfig
):
    nodes = _build_trie_nodes(forest.labels(sets, forest.depth))
    stop_depths = forest.stopping_depths(
        forest.weakest_links(np.array([len(shingle_set) for shingle_set in sets]))
    )
    # Masks by tree and row: whether the row searches that tree in this neighbourhood or in one with a smaller leader.
    rows = pc.list_parent_indices(chunk["leaders"]).to_numpy()
    trees, leaders = (
        column.to_numpy() for column in chunk["leaders"].flatten().flatten()
    )
    has_earlier_leader = np.zeros((forest.trees, len(chunk)), bool)
    has_earlier_leader[trees, rows] = leaders < chunk["leader"].to_numpy()[rows]
    has_current_leader = np.zeros_like(has_earlier_leader)
    has_current_leader[trees, rows] = leaders == chunk["leader"].to_numpy()[rows]
    root_depth = forest.root_depth

    def find_candidate_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        def shares_node(depth: int) -> np.ndarray:
            return nodes[depth - 1][:, left, None] == nodes[depth - 1][:, None, right]

        is_candidate = np.zeros((len(left), len(right)), bool)
        for depth in range(
            forest.depth, max(stop_depths[left].min(), stop_depths[right].min()) - 1, -1
        ):
            is_candidate |= (
                shares_node(depth).any(axis=0)
                & (stop_depths[left, None] <= depth)
                & (stop_depths[right] <= depth)
            )
        # Assign each pair to the smallest leader among its shared subtries so it is counted only once.
        shares_root = shares_node(root_depth)
        in_current, in_earlier = (
            (shares_root & mask[:, left, None] & mask[:, None, right]).any(axis=0)
            for mask in (has_current_leader, has_earlier_leader)
        )
        return is_candidate & in_current & ~in_earlier

    return find_candidate_pairs


def _cluster_documents(
    docs: DataFrame, forest: LSHForestConfig, count_links: bool
) -> DataFrame:
    texts = docs.select(doc_key(), text_or_empty())
    sketches = map_chunks(texts, _sketch, SKETCH_SCHEMA, forest=forest)
    shingle_fn = partial(shingle_sets, width=forest.shingle_words)
    search_fn = partial(_search_forest, forest=forest)
    similarity_config = SimilarityConfig(
        shingle_fn, forest.threshold, search_fn, forest.spare_trees
    )
    return cluster_by_similarity(texts, sketches, similarity_config, count_links)


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard similarity threshold and find the connected components.

    Words are split on ASCII whitespace and lowercased. A text that is empty or shorter than one shingle is linked
    only to texts with the same words. Repeated rows are linked like any other duplicates. Exact duplicates are
    merged before the search, and links within large groups of very similar documents are counted without pairwise
    comparison. Less similar groups take time proportional to their pair count; that work is distributed across tasks.

    Returns ``doc_id``, ``class_id`` (the smallest id in the cluster, nulls last), ``class_size`` and ``n_links``
    (the number of other rows directly linked to this one).
    """
    clusters = _cluster_documents(docs, forest, count_links=True)
    return clusters.selectExpr(
        "doc.doc_id AS doc_id", "first.doc_id AS class_id", "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster, preserving all input columns."""
    member_counts = (
        _cluster_documents(docs, forest, count_links=False)
        .filter("class_size > 1")
        .groupBy("doc", "first")
        .count()
    )
    duplicates = member_counts.filter("doc != first OR count > 1").selectExpr(
        "doc", "doc = first AS one_stays"
    )
    return drop_duplicate_docs(docs, checkpoint(duplicates))
