"""Bin-pack pieces into sequences: pair up the large pieces, then place the small ones by best-fit decreasing.

Pieces of equal length are interchangeable, so planning only needs a histogram of lengths. Spark computes the
histogram, ranks the pieces within each length, and joins them to the planned slots. This packs the whole corpus
at once, so no capacity is wasted at shard boundaries.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    lit,
    struct,
    when,
    xxhash64,
)

from riskmart.llm.tables import with_running_totals, row_struct
from riskmart.scratch import checkpoint
from riskmart.sources.local import create_local_dataframe


class SlotRange(NamedTuple):
    """Assignment of a rank range of equal-length pieces to consecutive sequences, ``each`` at a time, at ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


class _PackingPlanner:
    """Builds a packing plan, tracking open sequences as id ranges with the same remaining capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.left = dict(counts)
        self.capacity = capacity
        self.open: list[tuple[int, int, int]] = []
        self.sequences = 0
        self.slots: list[SlotRange] = []

    def start(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(
        self,
        length: int,
        free_space: int,
        first_id: int,
        count: int,
        per_sequence: int = 1,
    ) -> int:
        """Assign ``per_sequence`` pieces to each of ``count`` sequences and return the free space left in each."""
        rank = self.counts[length] - self.left[length]
        self.slots.append(
            SlotRange(
                length,
                rank,
                rank + count * per_sequence,
                first_id,
                per_sequence,
                self.capacity - free_space,
            )
        )
        self.left[length] -= count * per_sequence
        return free_space - per_sequence * length

    def leave_open(self, free_space: int, first_id: int, count: int) -> None:
        if free_space and count:
            insort(self.open, (free_space, first_id, count))

    def match(self, lengths: list[int]) -> None:
        """Greedily pair the longest piece with the longest one that fits, which maximizes the number of pairs."""
        for length in lengths:
            for paired_length in (
                other
                for other in lengths
                if other <= min(length, self.capacity - length)
            ):
                num_pairs = (
                    self.left[length] // 2
                    if paired_length == length
                    else min(self.left[length], self.left[paired_length])
                )
                if num_pairs:
                    first_id = self.start(num_pairs)
                    free_space = self.put(length, self.capacity, first_id, num_pairs)
                    self.leave_open(
                        self.put(paired_length, free_space, first_id, num_pairs),
                        first_id,
                        num_pairs,
                    )
                if not self.left[length]:
                    break
            if num_unpaired := self.left[length]:
                first_id = self.start(num_unpaired)
                self.leave_open(
                    self.put(length, self.capacity, first_id, num_unpaired),
                    first_id,
                    num_unpaired,
                )

    def best_fit(self, length: int) -> None:
        """Place pieces of ``length`` by best fit. A sequence stays the best fit until full, so it is filled in bulk."""
        while remaining := self.left[length]:
            best_index = bisect_left(self.open, (length,))
            if best_index < len(self.open):
                free_space, first_id, available = self.open.pop(best_index)
            else:
                free_space = self.capacity
                available = -(-remaining // (self.capacity // length))
                first_id = self.start(available)
            per_sequence = min(free_space // length, remaining)
            count = min(available, remaining // per_sequence)
            self.leave_open(
                self.put(length, free_space, first_id, count, per_sequence),
                first_id,
                count,
            )
            self.leave_open(free_space, first_id + count, available - count)


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a packing plan from the number of pieces of each length.

    Each length creates or splits at most three sequence ranges, and a sequence holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the bound on the plan's size depends only on the capacity.
    """
    planner = _PackingPlanner(counts, capacity)
    lengths = sorted(counts, reverse=True)
    planner.match([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        planner.best_fit(length)
    return planner.slots


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``pieces`` by ``length``, assigning each row a zero-based ``sequence_id`` and a contiguous ``offset``.

    Pieces longer than a third of ``capacity`` are paired greedily, at most two per sequence. The rest are placed
    by best-fit decreasing. Pieces of equal length are assigned in a deterministic pseudorandom order, and
    duplicate rows each get their own slot. All input columns are preserved, except that existing ``sequence_id``
    and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Spark cannot hash map types, so cast them to strings.
    hash_inputs = (
        pieces[i].cast("string") if "map<" in dtype else pieces[i]
        for i, (_, dtype) in enumerate(pieces.dtypes)
    )
    row_hash = xxhash64(*hash_inputs).alias("identity")
    checkpointed = checkpoint(
        pieces.select(col("length").cast("long"), row_hash, row_struct(pieces))
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length from 1 to {capacity}"
        )

    slots = create_local_dataframe(
        pieces.sparkSession,
        plan_slots(counts, capacity),
        dict.fromkeys(SlotRange._fields, "bigint"),
    )
    ranked = with_running_totals(checkpointed, "length", ["identity"], lit(1))
    assigned = ranked.join(broadcast(slots), "length").filter(
        "before >= first_rank AND before < end_rank"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (before - first_rank) div each AS sequence_id",
        "offset + (before - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
