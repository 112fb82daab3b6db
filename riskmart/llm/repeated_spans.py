"""Deduplicate long byte substrings across a corpus using suffix arrays (based on Lee et al., 2022).

A *window* is a suffix truncated to the minimum repeat length. A single suffix array would shuffle many times the
corpus size, so the array is partitioned by a key that equal windows always share and adjacent windows usually
share: their *seed*, the fixed-length substring with the smallest hash (a minimizer).

1. Count the seeds. A window whose seed occurs once has no duplicate, which rules out most of the text.
2. Shuffle each *run* of consecutive windows with the same repeated seed to that seed's partition, as one string.
3. For hot seeds with too many runs, merge identical runs and split the rest again with longer seeds, until the
   seed is the whole window. No group exceeds ``max_runs``, however frequent a passage is.
4. Sort the suffixes of each group and compute their longest previous factors. A window fully covered by its factor
   duplicates an earlier one. Hashes are only used for partitioning; matches are decided by comparing bytes.
5. Emit the windows to retain, and remove all other candidate windows from their documents.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    isnull,
    struct,
    when,
)

from riskmart.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_to_bytes,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    hash_spans,
)
from riskmart.llm.suffix_order import longest_previous_factors, sort_suffixes
from riskmart.llm.tables import DOC_TYPE, join_facts, doc_key, text_or_empty
from riskmart.llm.workers import in_whole_groups, map_chunks, run_bounds
from riskmart.scratch import checkpoint

_RUN_SCHEMA = f"seed long, text binary, doc {DOC_TYPE}, start long, copies long"
# Each byte of a run can expand to most of a window, so a chunk of this size yields up to 20 MB of windows to sort.
_SORT_CHUNK_BYTES = 1 << 16
_WINDOWS_PER_BLOCK = 1 << 20


def _seed_lengths(length: int) -> list[int]:
    """Return seed lengths from a third of a window upwards. Each step cuts the windows per run sixfold, down to one."""
    lengths = [-(-length // 3)]
    while lengths[-1] < length:
        lengths.append(length - (length - lengths[-1]) // 6)
    return lengths


def _merge_sorted_unique(*positions: np.ndarray) -> np.ndarray:
    """Merge sorted arrays into one sorted array of distinct values."""
    merged = np.sort(np.concatenate(positions), kind="stable")
    return merged[run_bounds(merged)[:-1]]


def _find_seed_changes(
    data: np.ndarray, start: int, length: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and seeds of the windows where the seed position changes, in the block at ``start``."""
    data = data[start : start + _WINDOWS_PER_BLOCK + length - 1]
    size = max(len(data) - seed_length + 1, 0)
    hashes = hash_spans(data, slice(0, size), slice(seed_length, seed_length + size))
    # Packing the position into the low bits breaks ties to the left and gives the argmin along with the minimum.
    position_mask = np.uint64((1 << 32) - 1)
    minima = hashes & ~position_mask | np.arange(size, dtype=np.uint64)
    covered = 1
    hashes_per_window = length - seed_length + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    changes = run_bounds(minima)[:-1]
    return start + changes, hashes[minima[changes] & position_mask].view(np.int64)


class _Runs:
    """The windows of a chunk's texts, grouped into runs that share the same seed occurrence.

    Run ``i`` has ``counts[i]`` windows, starts at byte ``starts[i]`` of ``data`` and belongs to text ``rows[i]``.
    """

    def __init__(self, texts: pa.Array, length: int, seed_length: int):
        self.data, self.bounds = flatten_to_bytes(texts)
        window_ends = np.maximum(self.bounds[1:] - length + 1, self.bounds[:-1])
        block_starts = range(0, max(len(self.data), 1), _WINDOWS_PER_BLOCK)
        block_changes = [
            _find_seed_changes(self.data, start, length, seed_length)
            for start in block_starts
        ]
        changes, seeds = map(np.concatenate, zip(*block_changes, strict=True))
        splits = _merge_sorted_unique(changes, self.bounds, window_ends)
        rows = np.searchsorted(self.bounds, splits[:-1], "right") - 1
        within_text = splits[:-1] < window_ends[rows]
        self.rows = rows[within_text]
        self.starts = splits[:-1][within_text]
        self.counts = np.diff(splits)[within_text]
        self.seeds = seeds[np.searchsorted(changes, self.starts, "right") - 1]

    def restrict(self, seeds_by_text: pa.ListArray) -> "_Runs":
        """Filter in place to the runs whose seed is listed for their text."""
        allowed_hashes = _pair_hashes(
            pc.list_parent_indices(seeds_by_text).to_numpy(),
            seeds_by_text.flatten().to_numpy(),
        )
        mask = np.isin(_pair_hashes(self.rows, self.seeds), allowed_hashes)
        self.rows, self.starts = self.rows[mask], self.starts[mask]
        self.counts, self.seeds = self.counts[mask], self.seeds[mask]
        return self


def _pair_hashes(rows: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return mix64(rows).view(np.int64) ^ seeds


def _count_seeds(chunk: pa.RecordBatch, length: int, seed_length: int):
    runs = _Runs(chunk["text"], length, seed_length)
    _, first_indices, counts = np.unique(
        _pair_hashes(runs.rows, runs.seeds), return_index=True, return_counts=True
    )
    return (
        runs.seeds[first_indices],
        chunk["doc"].take(runs.rows[first_indices]),
        counts,
    )


def _cut_runs(chunk: pa.RecordBatch, length: int, seed_length: int):
    """Return each text's distinct runs with their first offset and count, keeping output small for periodic text."""
    runs = _Runs(chunk["text"], length, seed_length)
    if "seeds" in chunk.schema.names:
        runs.restrict(chunk["seeds"])
    data, distinct_runs = runs.data.tobytes(), {}
    spans = zip(
        *map(
            memoryview, (runs.rows, runs.starts, runs.starts + runs.counts + length - 1)
        ),
        strict=True,
    )
    canonical_indices = (
        distinct_runs.setdefault((row, data[start:end]), run)
        for run, (row, start, end) in enumerate(spans)
    )
    first_indices, counts = np.unique(
        np.fromiter(canonical_indices, np.int64), return_counts=True
    )
    rows = runs.rows[first_indices]
    return (
        runs.seeds[first_indices],
        [text for _, text in distinct_runs],
        chunk["doc"].take(rows),
        chunk["start"].to_numpy()[rows]
        + runs.starts[first_indices]
        - runs.bounds[rows],
        chunk["copies"].to_numpy()[rows] * counts,
    )


def _surviving_windows(chunk: pa.RecordBatch, length: int, keep_first: bool):
    """Find the windows to retain in complete seed groups. Runs are in corpus order, so lower positions are earlier."""
    texts = chunk["text"].dictionary_encode()
    first_indices = np.unique(texts.indices.to_numpy(), return_index=True)[1]
    copies = np.bincount(texts.indices.to_numpy(), chunk["copies"].to_numpy())
    data, bounds = flatten_to_bytes(texts.dictionary)
    counts = np.diff(bounds) - length + 1
    positions = concat_ranges(bounds[:-1], counts)
    runs = offsets_to_row_indices(counts_to_offsets(counts))
    is_retained = np.repeat(keep_first | (copies == 1), counts)

    # Windows within a run are distinct, since each has the seed at a different offset.
    runs_per_seed = np.diff(run_bounds(chunk["seed"].to_numpy()[first_indices]))
    candidates = np.flatnonzero(
        np.repeat(np.repeat(runs_per_seed > 1, runs_per_seed), counts)
    )
    order, lcp = sort_suffixes(data, positions[candidates], length)
    suffixes = candidates[order]
    factors, sources = longest_previous_factors(suffixes, lcp, shortest=length)
    is_retained[suffixes[factors == length]] = False
    if not keep_first:
        is_retained[suffixes[sources[factors == length]]] = False

    segment_bounds = run_bounds(runs, is_retained)
    segment_mask = is_retained[segment_bounds[:-1]]
    windows = segment_bounds[:-1][segment_mask]
    sizes = np.diff(segment_bounds)[segment_mask]
    rows = first_indices[runs[windows]]
    return (
        chunk["doc"].take(rows),
        chunk["start"].to_numpy()[rows] + positions[windows] - bounds[runs[windows]],
        sizes,
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _remove_spans(chunk: pa.RecordBatch, length: int, seed_length: int):
    data, bounds = flatten_to_bytes(chunk["text"])
    candidate_rows = np.flatnonzero(chunk["seeds"].is_valid())
    runs = _Runs(chunk["text"].take(candidate_rows), length, seed_length).restrict(
        chunk["seeds"].take(candidate_rows)
    )
    starts = runs.starts - runs.bounds[runs.rows] + bounds[candidate_rows[runs.rows]]
    offsets, counts = (
        column.to_numpy() for column in chunk["survivors"].flatten().flatten()
    )
    retained_starts = (
        bounds[pc.list_parent_indices(chunk["survivors"]).to_numpy()] + offsets
    )
    is_repeat = _coverage_mask(
        starts, starts + runs.counts, len(data)
    ) & ~_coverage_mask(retained_starts, retained_starts + counts, len(data))

    edges = _merge_sorted_unique(run_bounds(is_repeat), bounds)
    repeats = np.flatnonzero(is_repeat[edges[:-1]])
    starts = edges[repeats]
    ends = edges[repeats + 1] + length - 1
    rows = np.searchsorted(bounds, starts, "right") - 1
    previous_ends = np.append(0, ends)[:-1]
    is_span_start = (starts > previous_ends) | (np.diff(rows, prepend=-1) > 0)
    bytes_removed = np.bincount(
        rows, ends - np.maximum(starts, previous_ends), len(chunk)
    ).astype(np.int64)
    retained_texts = to_binary_array(
        data[~_coverage_mask(starts, ends, len(data))],
        counts_to_offsets(np.diff(bounds) - bytes_removed),
    )
    span_counts = np.bincount(rows[is_span_start], minlength=len(chunk))
    return (
        chunk["doc"].field("doc_id"),
        np.diff(bounds),
        bytes_removed,
        span_counts,
        retained_texts,
    )


def _uncrowded(runs: DataFrame, length: int, max_runs: int) -> list[DataFrame]:
    """Split hot seeds, regrouping the same windows so that no seed has more than ``max_runs`` runs."""
    bounded_runs = []
    for seed_length in [*_seed_lengths(length)[1:], None]:
        first_occurrence = F.min(struct("doc", "start")).alias("first")
        merged = runs.groupBy("seed", "text").agg(
            first_occurrence, F.sum("copies").alias("copies")
        )
        runs = checkpoint(merged.select("seed", "text", "first.*", "copies"))
        hot_seeds = checkpoint(
            runs.groupBy("seed").count().filter(col("count") > max_runs)
        )
        if seed_length is None or hot_seeds.isEmpty():
            break
        with_counts = join_facts(runs, hot_seeds, "seed")
        bounded_runs.append(with_counts.filter(isnull("count")).select(runs.columns))
        hot_runs = join_facts(runs, hot_seeds, "seed", "inner")
        runs = map_chunks(
            hot_runs, _cut_runs, _RUN_SCHEMA, length=length, seed_length=seed_length
        )
    return [*bounded_runs, runs]


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, keep_first: bool = True, max_runs: int = 256
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs at an earlier position.

    Positions are ordered by ``doc_id`` (nulls first), then text hash, then offset. If ``keep_first`` is false, the
    first occurrence is also removed. Texts are treated as UTF-8 bytes; matches never cross a document boundary, may
    overlap, and are evaluated against the original input. Rows with the same id and text are duplicates of each
    other, and neither counts as the first. ``max_runs`` bounds task memory and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed spans) and the remaining bytes in
    ``kept``. Removal may split a multi-byte character, so decode ``kept`` leniently.
    """
    if length < 1 or max_runs < 1:
        raise ValueError("length and max_runs must be positive")
    length_kwargs = {"length": length, "seed_length": _seed_lengths(length)[0]}
    texts = docs.select(doc_key(), text_or_empty())

    seeds = checkpoint(
        map_chunks(
            texts,
            _count_seeds,
            f"seed long, doc {DOC_TYPE}, runs long",
            **length_kwargs,
        )
    )
    seed_counts = seeds.groupBy("seed").agg(
        F.sum("runs").alias("runs"), count("*").alias("texts")
    )
    repeated_seeds = checkpoint(
        seed_counts.filter("runs > 1").select(
            "seed", (col("texts") > max_runs).alias("crowded")
        )
    )
    candidate_docs = checkpoint(
        join_facts(seeds, repeated_seeds, "seed", "inner")
        .groupBy("doc")
        .agg(
            collect_set(when(~col("crowded"), col("seed"))).alias("rare"),
            collect_set(when(col("crowded"), col("seed"))).alias("crowded"),
        )
    )

    def build_runs(seed_column: str) -> DataFrame:
        doc_seeds = candidate_docs.filter(F.size(seed_column) > 0).select(
            "doc", col(seed_column).alias("seeds")
        )
        full_texts = join_facts(texts, doc_seeds, "doc", "inner").selectExpr(
            "*", "0L AS start", "1L AS copies"
        )
        return map_chunks(full_texts, _cut_runs, _RUN_SCHEMA, **length_kwargs)

    runs = reduce(
        DataFrame.unionByName,
        _uncrowded(build_runs("crowded"), length, max_runs),
        build_runs("rare"),
    )
    retained_windows = map_chunks(
        runs.repartition("seed").sortWithinPartitions("seed", "doc", "start"),
        _surviving_windows,
        f"doc {DOC_TYPE}, start long, count long",
        partial(in_whole_groups, keys=["seed"], chunk_bytes=_SORT_CHUNK_BYTES),
        length=length,
        keep_first=keep_first,
    )
    retained_by_doc = retained_windows.groupBy("doc").agg(
        collect_list(struct("start", "count")).alias("survivors")
    )
    candidate_seeds = candidate_docs.select(
        "doc", concat("rare", "crowded").alias("seeds")
    )
    removal_plan = candidate_seeds.join(retained_by_doc.hint("merge"), "doc", "left")
    return map_chunks(
        join_facts(texts, checkpoint(removal_plan), "doc"),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
        **length_kwargs,
    )
