import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskmart.llm import queries, tokens
from riskmart.llm.packing import assemble_sequences, pack, plan_slots
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(rows, path: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    chunks = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return chunks


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack chunks one at a time, as a reference implementation for `plan_slots`."""
    large_lengths = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop(0)])
        if best_fit := next(
            (length for length in large_lengths if length + bins[-1][0] <= capacity),
            None,
        ):
            large_lengths.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if not (
            candidate_bins := [
                items for items in bins if sum(items) + length <= capacity
            ]
        ):
            bins.append([])
        max(candidate_bins or bins[-1:], key=sum).append(length)
    return bins


def get_contiguous_pack_sizes(packed_rows) -> list[int]:
    pack_sizes = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == pack_sizes[row.sequence_id]
        pack_sizes[row.sequence_id] += row.length
    return sorted(pack_sizes.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_plan_slots_matches_reference_packing(lengths):
    pack_sizes = Counter()
    for slots in plan_slots(Counter(lengths), 30):
        for rank in range(slots.end_rank - slots.first_rank):
            sequence_id = slots.first_sequence + rank // slots.each
            assert (
                pack_sizes[sequence_id]
                == slots.offset + rank % slots.each * slots.length
            )
            pack_sizes[sequence_id] += slots.length
    assert sorted(pack_sizes.values()) == sorted(
        map(sum, reference_packing(lengths, 30))
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunks_match_full_text_tokenization(spark, name, by_word):
    edge_case_text = (
        "It's  ΟΔΟΣ é ́x y z <|endoftext|> a<|startoftext|>b \x1c\x00 İ 12,5\x0b'll "
    )
    rows = [*make_edge_case_rows(), (1, edge_case_text)]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = tokens.tokenize_to_pieces(docs, tokenizer_path(name), 64, 1, by_word)
    assert to_multiset(chunks) == to_multiset(
        expected_chunks(rows, tokenizer_path(name), 64)
    )


def test_word_encoder_matches_text_encoder_before_and_after_cache_is_full(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_path()).read_text(encoding="utf-8")
    )
    word_encoder = tokens._WordEncoder(tokenizer_broadcast)
    text_encoder = tokens._TextEncoder(tokenizer_broadcast)
    for seed in (0, 1, 0, 2, 3, 4, 3):
        texts = pa.array([generate_text(seed, 400), "", generate_text(seed + 1, 30)])
        assert word_encoder.encode(texts) == text_encoder.encode(texts)
    assert 20_000 <= word_encoder.known.nbytes < 30_000


def test_corpus_packing_is_contiguous_and_near_optimal(spark, corpus_dir, corpus_rows):
    packed_rows = queries.best_fit_packing(spark, corpus_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(corpus_rows, tokenizer_path(), 4096)
    ]
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    pack_sizes = get_contiguous_pack_sizes(packed_rows)
    assert pack_sizes == sorted(
        map(sum, reference_packing([row.length for row in packed_rows], 4096))
    )
    assert max(pack_sizes) <= 4096 and len(pack_sizes) <= sum(pack_sizes) // 4096 + 2


def test_sequences_preserve_all_chunks_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_rows()[:8],
        *make_edge_case_rows()[9:],
        *((i, generate_text(i, i)) for i in range(40)),
    ]
    packed_df, multi_partition_df = (
        pack(
            tokens.tokenize_to_pieces(
                documents(spark, rows, partitions), tokenizer_path(), 128, 1
            ),
            128,
        )
        for partitions in (1, 5)
    )
    assert to_multiset(packed_df) == to_multiset(multi_partition_df)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )
    assert sorted(
        len(ids) // 4 for ids in sequences.values()
    ) == get_contiguous_pack_sizes(packed_df.collect())


def test_handles_skewed_chunk_lengths(spark):
    chunks = spark.range(30_000).selectExpr(
        "map(id, 1) AS before", "IF(id % 3 = 0, id % 100 + 1, 37) AS length"
    )
    pack_sizes = get_contiguous_pack_sizes(pack(chunks, 100).collect())
    assert (
        max(pack_sizes) == 100
        and sum(pack_sizes) == chunks.groupBy().sum("length").first()[0]
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(queries.sequence_pieces(documents(spark, [])), 4096).collect() == []
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack(spark.range(12).toDF("length"), 10)
