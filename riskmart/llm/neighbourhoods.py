"""Compare documents that share a bucket without materializing candidate pairs.

A bucket's *leader* is its minimum node id, and buckets with the same leader form a *neighbourhood*. Near duplicates
share many buckets but few leaders, so each text is shuffled a few times instead of once per bucket or pair. A large
neighbourhood is split into blocks, and each pair of blocks is a *tile*: a bounded unit of work for one task.

When a leader has many members, each is first compared with the leader only. Those similar enough to it form a
*core* whose members need no pairwise comparison, so a very large group of near duplicates takes linear time.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from riskmart.functions.windows import over, running_window
from riskmart.llm.arrays import counts_to_offsets, offsets_to_row_indices
from riskmart.llm.components import connected_components
from riskmart.llm.tables import DOC_TYPE, join_facts, get_shuffle_partitions
from riskmart.llm.workers import in_whole_groups, map_chunks, run_bounds
from riskmart.operators.joins import join_splitting_hot_keys
from riskmart.operators.unions import union_by_name
from riskmart.scratch import checkpoint

# The sketch that an operator computes per document: a digest of its set and the buckets to search for candidates.
SKETCH_SCHEMA = f"doc {DOC_TYPE}, digest binary, buckets array<long>"

_BLOCK_DOCUMENTS = 256
_BLOCK_BYTES = 1 << 21
_COLUMNS_PER_BLOCK = 4096
_TILE_KEYS = ["leader", "low", "high"]
_NO_CORE = -1


def _search_all_pairs(chunk: pa.RecordBatch, sets: Sequence[np.ndarray]) -> Callable:
    return lambda left, right: True


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose sets, built by ``sets_of``, have a Jaccard similarity of ``threshold`` or more.

    ``search(chunk, sets)`` prepares a chunk of tiles. It returns a function that maps a tile's left and right rows to
    a mask of candidate pairs. Link counts are only correct if it proposes each pair in just one neighbourhood.

    Each document skips its ``spare_buckets`` largest buckets. All documents rank buckets in the same order, so a pair
    that shares more buckets than that is still compared, in its smallest shared bucket.
    """

    sets_of: Callable[[pa.Array], list[np.ndarray]]
    threshold: float
    search: Callable = _search_all_pairs
    spare_buckets: int = 0


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying indicator matrices."""
    left_values = np.concatenate(left)
    right_values = np.concatenate(right)
    values, columns = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    sides = np.split(columns, [len(left_values)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(values)) for side in sides)
    )
    shared_column = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    entries = [
        (
            len(sets),
            offsets_to_row_indices(
                counts_to_offsets([len(members) for members in sets])
            ),
            shared_column[side],
        )
        for sets, side in zip((left, right), sides, strict=True)
    ]
    total = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width := int(is_shared.sum()), _COLUMNS_PER_BLOCK):
        matrices = []
        for height, rows, columns in entries:
            in_block = (columns >= start) & (columns < start + _COLUMNS_PER_BLOCK)
            matrices.append(
                np.zeros((height, min(width - start, _COLUMNS_PER_BLOCK)), np.float32)
            )
            matrices[-1][rows[in_block], columns[in_block] - start] = 1
        total += (matrices[0] @ matrices[1].T).astype(np.int64)
    return total


def _verify_candidates(
    candidates: np.ndarray, left: list, right: list, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs of non-empty sets with a Jaccard similarity of at least ``threshold``.

    A size filter prunes pairs first, and sets with no remaining candidates are not compared.
    """
    left_sizes = np.array([len(s) for s in left])[:, None]
    right_sizes = np.array([len(s) for s in right])
    candidates = candidates & (
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        >= threshold
    )
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    overlap = np.zeros(candidates.shape, np.int64)
    if len(rows):
        overlap[np.ix_(rows, columns)] = _intersection_sizes(
            [left[row] for row in rows], [right[column] for column in columns]
        )
    return candidates & (overlap / (left_sizes + right_sizes - overlap) >= threshold)


def _min_connected_nodes(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum node id reachable through ``adjacency`` from each left and right node."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(new_left, left):
            return left, right
        left = new_left


def _iter_tile_sides(chunk: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    leader, low, high, block = (
        chunk[name].to_numpy() for name in (*_TILE_KEYS, "block")
    )
    for start, end in pairwise(run_bounds(leader, low, high)):
        left, right = (
            start + np.flatnonzero(block[start:end] == side[start])
            for side in (low, high)
        )
        if len(left) and len(right):
            yield left, right


def _compare_tiles(chunk: pa.RecordBatch, similarity: SimilarityConfig):
    """Return each linked row's node, minimum connected node and number of linked documents within its tile."""
    sets = similarity.sets_of(chunk["text"])
    find_candidates = similarity.search(chunk, sets)
    nodes = chunk["node"].to_numpy()
    copies = chunk["copies"].to_numpy()
    link_counts = np.zeros(len(chunk), np.int64)
    min_nodes = nodes.copy()
    for left, right in _iter_tile_sides(chunk):
        is_self_pair = left[:, None] == right
        sides = ([sets[row] for row in side] for side in (left, right))
        adjacency = _verify_candidates(
            find_candidates(left, right) & ~is_self_pair, *sides, similarity.threshold
        )
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        min_nodes[left], min_nodes[right] = _min_connected_nodes(
            adjacency | is_self_pair, nodes[left], nodes[right]
        )
    return (
        nodes[link_counts > 0],
        min_nodes[link_counts > 0],
        link_counts[link_counts > 0],
    )


def _close_to_leader(
    chunk: pa.RecordBatch, similarity: SimilarityConfig, at_least: float
):
    member_sets, leader_sets = (
        similarity.sets_of(chunk[name]) for name in ("text", "leader_text")
    )
    overlap = np.array(
        [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(member_sets, leader_sets, strict=True)
        ]
    )
    union_sizes = (
        np.array(
            [len(a) + len(b) for a, b in zip(member_sets, leader_sets, strict=True)]
        )
        - overlap
    )
    return (
        chunk.select(["node", "core", "copies"])
        .filter(overlap / union_sizes >= at_least)
        .columns
    )


def _members(texts: DataFrame, sets: DataFrame, spare_buckets: int) -> DataFrame:
    """Return each node that shares a bucket, with its ``text``, ``copies`` and the ``leaders`` of those buckets."""
    entries = sets.select("node", posexplode("buckets").alias("place", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("crowd")
    )
    by_node = join_facts(
        entries, checkpoint(buckets.filter("crowd > 1")), "bucket", "inner"
    ).groupBy("node")
    ranked = by_node.agg(
        sort_array(collect_list(struct("crowd", "bucket", "place", "leader"))).alias(
            "shared"
        )
    )
    searched_buckets_sql = f"slice(shared, 1, size(shared) - {spare_buckets})"
    node_leaders = ranked.filter(size("shared") > spare_buckets).selectExpr(
        "node",
        f"transform({searched_buckets_sql}, each -> struct(each.place, each.leader)) AS leaders",
    )
    candidates = checkpoint(
        node_leaders.join(sets.select("node", "doc", "copies").hint("merge"), "node")
    )
    # The input may contain duplicate rows, so deduplicate to keep one text per node.
    return checkpoint(
        join_facts(texts, candidates, "doc", "inner").drop("doc").distinct()
    )


def _assign_cores(
    members: DataFrame, similarity: SimilarityConfig, at_least: float
) -> DataFrame:
    """Assign a ``core`` to each member ``at_least`` similar to its minimum leader, if that leader has many members."""
    candidates = members.select(
        "node", "copies", "text", array_min("leaders.leader").alias("core")
    )
    hot_leaders = checkpoint(
        candidates.groupBy("core")
        .count()
        .filter(col("count") > _BLOCK_DOCUMENTS)
        .select("core")
    )
    if hot_leaders.isEmpty():
        return candidates.select("node", "core", "copies").limit(0)
    leader_texts = join_facts(
        members.selectExpr("node AS core", "text AS leader_text"),
        hot_leaders,
        "core",
        "inner",
    )
    with_leader_text = join_facts(candidates, checkpoint(leader_texts), "core", "inner")
    schema = "node long, core long, copies long"
    return checkpoint(
        map_chunks(
            with_leader_text,
            _close_to_leader,
            schema,
            similarity=similarity,
            at_least=at_least,
        )
    )


def _tiles(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each member once per tile it belongs to. Blocks of the same core are not paired with each other."""
    member_sizes = members.selectExpr(
        "node",
        "array_distinct(leaders.leader) AS leaders",
        "octet_length(text) AS bytes",
    )
    memberships = member_sizes.join(cores.hint("merge"), "node", "left").selectExpr(
        "node",
        "bytes",
        f"coalesce(core, {_NO_CORE}) AS core",
        "explode(leaders) AS leader",
    )
    blocks_needed = greatest(
        count("*") / _BLOCK_DOCUMENTS, F.sum("bytes") / _BLOCK_BYTES
    )
    block_counts = memberships.groupBy("leader", "core").agg(
        ceil(blocks_needed).alias("own")
    )
    block_counts = block_counts.selectExpr(
        "*",
        f"sum(own) {running_window(['leader'], 'core')} - own AS earlier",
        f"sum(own) {over(['leader'])} AS blocks",
        f"IF(core = {_NO_CORE}, 0, own) AS skipped",
    )
    assignment = expr(
        "struct(leader, earlier + pmod(xxhash64(node), own) AS block, earlier, skipped, blocks)"
    )
    with_blocks = join_splitting_hot_keys(
        memberships, block_counts.filter("blocks > skipped"), ["leader", "core"]
    )
    # Joining the texts on node also spreads the replication for a large neighbourhood across many tasks.
    return (
        members.join(
            with_blocks.groupBy("node")
            .agg(collect_list(assignment).alias("seats"))
            .hint("merge"),
            "node",
        )
        .selectExpr(*members.columns, "inline(seats)")
        .selectExpr("*", "explode(sequence(0L, blocks - skipped - 1)) AS turn")
        .selectExpr("*", "IF(turn < earlier, turn, turn + skipped) AS facing")
        .selectExpr(
            *members.columns,
            "leader",
            "block",
            "least(block, facing) low",
            "greatest(block, facing) high",
        )
    )


def _build_edges(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Build edges from ``node`` to a connected ``other`` node, with a partial link count in ``partners``."""
    # By the triangle inequality, any two sets within half the allowed Jaccard distance of a third are linked.
    cores = _assign_cores(
        members,
        similarity,
        (1 + similarity.threshold) / 2 if count_links else similarity.threshold,
    )
    core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("total"))
    core_edges = join_splitting_hot_keys(cores, core_sizes, ["core"]).selectExpr(
        "node", "core", "total - copies"
    )
    # An explicit partition count stops AQE from coalescing by size, which would ignore each tile's compute cost.
    tile_edges = map_chunks(
        _tiles(members, cores)
        .repartition(get_shuffle_partitions(members), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS),
        _compare_tiles,
        "node long, other long, partners long",
        partial(in_whole_groups, keys=_TILE_KEYS),
        similarity=similarity,
    )
    return checkpoint(tile_edges.union(core_edges))


def cluster_by_similarity(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Link similar documents (``doc``, ``text``) within their buckets and cluster them by connected component.

    ``sketches`` must match `SKETCH_SCHEMA`. Documents with the same digest are linked without being compared.
    Returns, for each row, ``doc``, the ``first`` document of its cluster (lowest id, nulls last), ``class_size`` and,
    if ``count_links`` is set, ``n_links``. Otherwise, a core includes every member that is linked to its leader.
    """
    sketches = checkpoint(sketches)
    sort_key = struct(isnull("doc.doc_id").alias("no_id"), "doc")
    sets = sketches.groupBy("digest", "buckets").agg(
        F.min(sort_key)["doc"].alias("doc"), count("*").alias("copies")
    )
    sets = checkpoint(sets.withColumn("node", monotonically_increasing_id()))

    edges = _build_edges(
        _members(texts, sets, similarity.spare_buckets), similarity, count_links
    )
    components = connected_components(edges.filter("node != other").drop("partners"))
    node_stats = union_by_name([edges.drop("other"), components]).groupBy("node")
    node_stats = node_stats.agg(
        F.sum("partners").alias("partners"), F.max("component").alias("component")
    )
    nodes = checkpoint(
        sets.join(node_stats.hint("merge"), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "digest",
            "doc",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(partners, 0) + copies - 1 AS n_links",
        )
    )
    clusters = nodes.groupBy("component").agg(
        F.min(sort_key)["doc"].alias("first"), F.sum("copies").alias("class_size")
    )
    by_digest = join_splitting_hot_keys(nodes.drop("doc"), clusters, ["component"])
    return join_splitting_hot_keys(
        sketches.drop("buckets"), by_digest, ["digest"], "left"
    ).selectExpr(
        "doc",
        "coalesce(first, doc) AS first",
        "coalesce(class_size, 1L) AS class_size",
        *["coalesce(n_links, 0L) AS n_links"] * count_links,
    )
