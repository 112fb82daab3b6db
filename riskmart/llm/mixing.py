"""Mix sources according to target weights, producing shuffled shards of fixed-length blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks of words.
2. Each output shard samples how many of its slots go to each source. The samples are multinomial and capped by each
   source's remaining quota, so individual shards vary while the totals meet every target.
3. A source's n-th slot is assigned block ``permutation(n)``, with a new permutation for each epoch over the source.
4. Blocks are joined to slots on the block index.

The block list is never materialized: a task can compute any shard's slots from the seed and one row per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    to_json,
    when,
)

from riskmart.llm.arrays import (
    Words,
    counts_to_offsets,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
)
from riskmart.llm.tables import doc_key, with_running_totals, row_struct
from riskmart.llm.workers import Batches, map_chunks, make_text_udf
from riskmart.operators.joins import join_splitting_hot_keys, split_by_possible_match
from riskmart.scratch import checkpoint
from riskmart.sources.local import create_local_dataframe

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_passes: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_passes`` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining * active_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high = values[pending] >> bits
        low = values[pending] & mask
        for round_index in range(4):
            high, low = low, high ^ (
                mix64(low ^ mix64(keys[pending] + np.uint64(round_index))) & mask
            )
        values[pending] = high << bits | low
        pending = pending[values[pending] >= sizes[pending].astype(np.uint64)]
    return values.astype(np.int64)


@dataclass(frozen=True, eq=False)
class _Schedule:
    """Per-source word counts and quotas, plus the block and shard layout of the output."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks_per_pass(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def slots(self) -> np.ndarray:
        full_passes, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_passes * self.blocks_per_pass + -(-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return -(-int(self.slots.sum()) // self.shard_blocks)

    def draw(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot offset and slot count for this shard.

        Bisects the shard range, sampling one split per level.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self.sizes)
        counts = self.slots
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = np.zeros_like(counts)
            while unassigned := (middle - low) * self.shard_blocks - left_counts.sum():
                capacity = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(unassigned, capacity / capacity.sum()), capacity
                )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def _row_by_row(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _fill_shard(chunk: pa.RecordBatch, schedule: _Schedule):
    shard = chunk["id"][0].as_py()
    offsets, counts = schedule.draw(shard)
    sources = offsets_to_row_indices(counts_to_offsets(counts))
    sizes = schedule.sizes[sources]
    block_words = schedule.block_words
    epochs, positions = np.divmod(
        concat_ranges(offsets, counts), schedule.blocks_per_pass[sources]
    )
    # A source's partial block comes last in each epoch, and its final slot is truncated to the quota.
    word_counts = np.minimum(
        block_words,
        np.minimum(sizes, schedule.quotas[sources] - epochs * sizes)
        - positions * block_words,
    )
    keys = mix64(
        mix64(mix64(np.full(len(sources), schedule.seed)) ^ sources.astype(np.uint64))
        ^ epochs.astype(np.uint64)
    )
    blocks = positions.copy()
    is_full = positions < sizes // block_words
    blocks[is_full] = permute_indices(
        positions[is_full], sizes[is_full] // block_words, keys[is_full]
    )
    slots = np.random.default_rng([schedule.seed, shard]).permutation(len(sources))
    return np.full(len(sources), shard), slots, sources, epochs, blocks, word_counts


def _count_words(texts: pa.Array) -> np.ndarray:
    return np.diff(Words.of(texts).bounds)


@dataclass(frozen=True)
class Mixture:
    """A data mixture represented as two DataFrames.

    ``documents`` holds each row's ``doc``, ``source``, ``size``, ``source_size``, ``target`` and ``before`` (its word
    offset within the source). ``spans`` maps documents to the output: ``n_words`` words of ``doc``, starting at
    ``first_word``, are placed at ``offset`` in block ``slot`` of ``shard`` during pass ``epoch`` over the source.
    """

    documents: DataFrame
    spans: DataFrame

    def words_taken(self) -> DataFrame:
        """Count the words sampled from each input row, including repeats.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        join_keys = ["source_no", "before", "size"]
        sampled_counts = self.spans.groupBy(join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return join_splitting_hot_keys(
            self.documents, sampled_counts, join_keys, "left"
        ).selectExpr(
            "doc.doc_id AS doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as rows of ``docs``, one per contiguous passage sampled from a document in each epoch.

        A fully sampled document keeps its original text. Otherwise the text is the passage's words, each with its
        trailing whitespace.
        """
        doc_epoch_keys = ["source_no", "before", "epoch"]
        window = Window.partitionBy(*doc_epoch_keys).orderBy("first_word")
        skipped = (
            col("first_word") + col("n_words") - F.sum("n_words").over(window)
        ).alias("skipped")
        passages = (
            self.spans.select("*", skipped)
            .groupBy(
                *doc_epoch_keys, "skipped", struct("doc", "source").alias("key"), "size"
            )
            .agg(
                F.min("first_word").cast("int").alias("first_word"),
                F.sum("n_words").cast("int").alias("n_words"),
            )
        )
        words = regexp_extract_all("row.text", lit(_WORD_AND_SPACE), 0)
        passage = array_join(F.slice(words, col("first_word") + 1, "n_words"), "")
        text = when(col("n_words") == col("size"), col("row.text")).otherwise(passage)
        joined = join_splitting_hot_keys(passages, self._one_row_per_key(docs), ["key"])
        return joined.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def _one_row_per_key(self, docs: DataFrame) -> DataFrame:
        """Deduplicate on id, text and source, keeping the row whose JSON representation sorts first.

        Duplicate rows already have their own passages, so the join needs only one row per key.
        """
        key_counts = self.documents.groupBy(
            struct("doc", "source").alias("key")
        ).count()
        rows = docs.select(struct(doc_key(), "source").alias("key"), row_struct(docs))
        possible_duplicates, unique_rows = split_by_possible_match(
            rows, checkpoint(key_counts.filter("count > 1")), ["key"]
        )
        return unique_rows.union(
            possible_duplicates.groupBy("key").agg(min_by("row", to_json("row")))
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    block_words: int = 4096,
    shard_blocks: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mixture:
    """Sample a fraction ``share`` of the corpus's words, allocated across ``source`` values by weight.

    Words are split on ASCII whitespace. ``weights`` is either a mapping from source to weight (missing sources get
    0) or a function that builds one from the sources in code point order. Null counts as a source and sorts last.
    Each source contributes its `compute_capped_targets` value, rounded to the nearest word, and is sampled without
    replacement within each epoch. Duplicate rows are treated as separate documents; texts with no words are skipped.

    One row per source is collected and broadcast. Raises ``ValueError`` if there are more than ``max_sources``.
    """
    spark = docs.sparkSession
    doc_sizes = checkpoint(
        docs.select(
            doc_key(),
            "source",
            make_text_udf(_count_words, "long")("text").alias("size"),
        )
    )
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy(asc_nulls_last("source"))
        .take(max_sources + 1)
    )
    if len(totals) > max_sources:
        raise ValueError(f"there are more than {max_sources} sources")
    names = [row[0] for row in totals]
    sizes = [row[1] for row in totals]
    source_weights = weights(names) if callable(weights) else weights
    if (
        min(share, seed, *source_weights.values()) < 0
        or min(max_passes, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "weights, share and seed can't be negative, and the other settings must be positive"
        )
    word_budget = Fraction(share) * sum(sizes)
    targets = compute_capped_targets(
        sizes, [source_weights.get(name, 0) for name in names], word_budget, max_passes
    )

    schema = {
        "source_no": "int",
        "name": "string",
        "source_size": "bigint",
        "target": "double",
    }
    sources = create_local_dataframe(
        spark,
        zip(range(len(names)), names, sizes, map(float, targets), strict=True),
        schema,
    )
    enriched_docs = doc_sizes.join(
        broadcast(sources), col("source").eqNullSafe(col("name"))
    ).drop("name")
    documents = checkpoint(
        with_running_totals(enriched_docs, "source_no", ["doc"], col("size"), seed)
    )
    doc_blocks = documents.filter("size > 0").selectExpr(
        "*",
        f"explode(sequence(before div {block_words}, (before + size - 1) div {block_words})) AS block",
    )

    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = _Schedule(
        np.array(sizes, np.int64), quotas, block_words, shard_blocks, seed
    )
    slots = map_chunks(
        spark.range(schedule.shards),
        _fill_shard,
        "shard long, slot int, source_no int, epoch int, block long, words long",
        _row_by_row,
        schedule=schedule,
    )
    block_start = col("block") * block_words
    start = greatest("before", block_start)
    end = least(col("before") + col("size"), block_start + col("words"))
    spans = doc_blocks.join(slots.hint("merge"), ["source_no", "block"]).withColumns(
        {
            "offset": start - block_start,
            "first_word": start - col("before"),
            "n_words": end - start,
        }
    )
    return Mixture(
        documents, spans.filter("n_words > 0").drop("words", "source_size", "target")
    )
