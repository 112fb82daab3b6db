from collections import Counter

import pytest

import corpus_pipeline
from riskmart.llm import queries
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_boilerplate import reference_boilerplate_removal
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_mixing import reference_capped_allocation
from tests.llm.test_packing import (
    expected_chunks,
    get_contiguous_pack_sizes,
    tokenizer_path,
)


def run_stages_separately(spark, docs, corpus_dir, output_dir) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs), corpus_dir).write.parquet(
            str(output_dir / name)
        )
        docs = spark.read.parquet(str(output_dir / name))
        assert (
            docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
            or stage is corpus_pipeline.pack_sequences
        )
        results.append(docs.collect())
    return results


def count_words_by_source(rows) -> list[int]:
    counts = Counter()
    for row in rows:
        counts[row.source] += len(row.text.encode().split())
    return [count for _, count in sorted(counts.items())]


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, tmp_path
):
    docs = queries.read_table(spark, corpus_dir, "documents")
    filtered, cleaned, deduplicated, mixed, packed = run_stages_separately(
        spark, docs, corpus_dir, tmp_path
    )

    accepted = queries.quality_scores(spark, corpus_dir).filter("predicted = 1")
    assert (
        to_multiset(filtered) == to_multiset(docs.join(accepted, "doc_id", "semi"))
        and 700 < len(filtered) < 950
    )
    expected = reference_boilerplate_removal(
        [(row.doc_id, row.source, row.text) for row in filtered],
        0.02,
        3,
        count_copies=False,
    )
    assert to_multiset(
        (row.doc_id, row.text, row.n_chars) for row in cleaned
    ) == to_multiset((r[0], r[2], len(r[2])) for r in expected)
    assert to_multiset(row[:1] for row in deduplicated) == to_multiset(
        {row[1:2] for row in brute_force_jaccard_join(cleaned)}
    )
    targets = reference_capped_allocation(
        count_words_by_source(deduplicated), ([1, 2, 3] * 7)[:20]
    )
    assert count_words_by_source(mixed) == pytest.approx(targets, abs=0.5)
    assert to_multiset(row[:5] for row in packed) == to_multiset(
        expected_chunks(mixed, tokenizer_path(), 4096)
    )
    assert max(get_contiguous_pack_sizes(packed)) <= 4096
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(packed)


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, corpus_dir, tmp_path, rows
):
    results = run_stages_separately(spark, documents(spark, rows), corpus_dir, tmp_path)
    assert all(bool(result) == bool(rows) for result in results)
    assert len(results[2]) == max(len(rows) - 3, 0)


def test_keeps_one_copy_of_heavily_duplicated_text(spark, corpus_dir):
    texts = [generate_text(seed, 60) for seed in range(40)] + [
        generate_text(99, 60)
    ] * 20
    docs = documents(
        spark,
        [
            (doc_id, f"{text}\nShare this", "en", "news")
            for doc_id, text in enumerate(texts)
        ],
    )
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, corpus_dir)
    deduplicated = corpus_pipeline.keep_one_of_near_duplicates(
        spark, cleaned, corpus_dir
    )
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        enumerate(texts[:41])
    )
