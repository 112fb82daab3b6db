import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.llm import golomb, queries
from riskmart.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_exact_dedup(docs) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()


def make_duplicate_rows() -> list[tuple]:
    whitespace_variants = [
        (1, "a b"),
        (2, "a\t\x0b\x0c b"),
        (3, "ab \r\n "),
        (None, "a    b"),
        (4, "a b"),
        (5, "A b"),
    ]
    generated_rows = [
        (100 + i, generate_text(i % 7 if i % 2 else i, 8)) for i in range(300)
    ]
    return [*make_edge_case_rows(), *whitespace_variants, *generated_rows]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.uint64))
    ).tolist() == sorted(values)


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**14, np.uint64))
    assert 8 * len(golomb.encode(values)) / len(values) < 30 - 14 + 1.7


@pytest.mark.parametrize("fingerprint_bits", [None, 1, 9, 62])
def test_fingerprint_collisions_do_not_affect_duplicate_groups(spark, fingerprint_bits):
    docs = with_conflicting_columns(documents(spark, make_duplicate_rows()))
    assert to_multiset(
        find_exact_duplicates(docs, fingerprint_bits=fingerprint_bits)
    ) == to_multiset(reference_exact_dedup(docs))


def test_finds_duplicates_across_arrow_batches(spark, configure):
    docs = documents(spark, make_duplicate_rows(), partitions=1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert to_multiset(find_exact_duplicates(docs)) == to_multiset(
        reference_exact_dedup(docs)
    )


def test_drops_duplicates_and_preserves_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, make_duplicate_rows()))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and not to_multiset(
        deduplicated
    ) - to_multiset(docs)
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        row[:1] for row in reference_exact_dedup(docs) if row[3]
    )


def test_matches_reference_on_corpus_and_handles_empty_input(spark, corpus_dir):
    expected = reference_exact_dedup(queries.read_table(spark, corpus_dir, "documents"))
    assert to_multiset(queries.exact_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )
    assert find_exact_duplicates(documents(spark, [])).collect() == []
