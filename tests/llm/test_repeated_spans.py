import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm import queries, repeated_spans
from riskmart.llm.repeated_spans import remove_repeated_spans
from riskmart.llm.suffix_order import longest_previous_factors, sort_suffixes
from tests.llm.corpus import (
    to_multiset,
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_span_dedup(rows, length: int, keep_first: bool) -> list[tuple]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        text[start : start + length]
        for _, text in texts
        for start in range(len(text) - length + 1)
    )
    seen, results = set(), []
    for doc_id, text in sorted(texts) if keep_first else texts:
        keep_mask = [True] * len(text)
        for start in range(len(text) - length + 1):
            window = text[start : start + length]
            if counts[window] > 1:
                if window in seen or not keep_first:
                    keep_mask[start : start + length] = [False] * length
                seen.add(window)
        n_removed_spans = sum(not keep for keep, _ in groupby(keep_mask))
        results.append(
            (
                doc_id,
                len(text),
                keep_mask.count(False),
                n_removed_spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def make_repeated_span_rows() -> list[tuple]:
    """Build rows with shared spans just under and over 60 bytes in varied contexts, near-duplicates and periodic texts."""
    short_span = generate_text("short", 40)[:55]
    long_span = generate_text("long", 40)[:70]
    base = generate_text("base", 80)
    texts = [
        f"{generate_text(n, n % 12)}{long_span if n % 3 else short_span}{generate_text(-n, n % 9)}"
        for n in range(1, 90)
    ]
    texts += [mutate_text(base, seed, 2) for seed in range(20)] + [
        base,
        base,
        "z" * 60,
        "y" * 61,
        "né " * 70,
    ]
    return list(enumerate(texts))


@settings(deadline=None, max_examples=200)
@given(st.text("ab", min_size=1, max_size=40))
def test_longest_previous_factors_match_brute_force(text):
    padded = np.frombuffer(text.encode() + bytes(range(128, 168)), np.uint8)
    suffix_array, lcp = sort_suffixes(padded, np.arange(len(text)), 40)
    factors, sources = longest_previous_factors(suffix_array, lcp)
    for position, factor, source in zip(suffix_array, factors, sources, strict=True):
        assert factor == max(
            (
                len(commonprefix([text[position:], text[start:]]))
                for start in range(position)
            ),
            default=0,
        )
        assert (
            not factor
            or suffix_array[source] < position
            and text[suffix_array[source] :][:factor] == text[position:][:factor]
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("max_runs", [2, 256])
def test_span_removal_matches_brute_force(spark, keep_first, max_runs):
    rows = make_repeated_span_rows()
    result = remove_repeated_spans(documents(spark, rows), 60, keep_first, max_runs)
    assert to_multiset(result) == to_multiset(
        brute_force_span_dedup(rows, 60, keep_first)
    )


@pytest.mark.parametrize(
    ("length", "keep_first"), [(1, True), (2, False), (11, True), (12, False)]
)
def test_span_removal_matches_brute_force_on_binary_alphabet(spark, length, keep_first):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    result = remove_repeated_spans(
        documents(spark, rows), length, keep_first, max_runs=20
    )
    assert to_multiset(result) == to_multiset(
        brute_force_span_dedup(rows, length, keep_first)
    )


def test_runs_per_seed_do_not_exceed_max_runs(spark, monkeypatch):
    original_fn = repeated_spans._uncrowded
    captured_dfs = []
    monkeypatch.setattr(
        repeated_spans,
        "_uncrowded",
        lambda *args: captured_dfs.extend(original_fn(*args)) or captured_dfs,
    )
    remove_repeated_spans(documents(spark, make_repeated_span_rows()), 60, max_runs=4)
    assert len(captured_dfs) > 2
    assert (
        max(
            count
            for df in captured_dfs
            for _, count in df.groupBy("seed").count().collect()
        )
        <= 4
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert to_multiset(
        remove_repeated_spans(docs, 50, keep_first=False)
    ) == to_multiset(brute_force_span_dedup(make_edge_case_rows(), 50, False))
    assert [
        row.n_removed
        for row in remove_repeated_spans(docs, 50).filter("doc_id = 9100").collect()
    ] == [0, 0]
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_detects_repeated_spans_in_multi_megabyte_documents(spark):
    long_text = random.Random(0).randbytes(1_500_000).hex()
    offset = 2**20
    rows = [
        (1, long_text),
        (2, f"<{long_text[offset - 300 : offset + 300]}>"),
        (3, f"<{long_text[-400:]}"),
        (4, "a" * 2_000_000),
    ]
    result = remove_repeated_spans(documents(spark, rows), keep_first=False).drop(
        "kept"
    )
    expected = [
        (1, 3_000_000, 1000, 2),
        (2, 602, 600, 1),
        (3, 401, 400, 1),
        (4, 2_000_000, 2_000_000, 1),
    ]
    assert sorted(result.collect()) == expected


def test_query_removes_all_occurrences_of_repeated_spans(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = queries.read_table(spark, data_dir, "documents").collect()
    expected = [
        (*row[:4], sha256(row[4]).hexdigest())
        for row in brute_force_span_dedup(rows, 400, False)
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)
    assert to_multiset(queries.repeated_span_removal(spark, data_dir)) == to_multiset(
        expected
    )
