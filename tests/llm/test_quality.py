from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskmart.llm import queries
from riskmart.llm.quality import fit_neighbour_model, quality_score, term_frequencies
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    return [
        queries.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    ]


def test_held_out_recall_exceeds_threshold_for_each_class(spark, corpus_dir, tables):
    scored_df = queries.quality_scores(spark, corpus_dir)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_df.collect()
    )
    held_out = scored_df.filter("held_out").join(tables[1], "doc_id").collect()
    for label in (0, 1):
        correct = [row.predicted == label for row in held_out if row.quality == label]
        assert len(correct) > 5 and sum(correct) / len(correct) > 0.9


def test_scores_are_independent_of_held_out_labels_and_partitioning(tables):
    docs, labels = tables
    flipped_labels = labels.withColumn(
        "quality", col("quality").bitwiseXOR(queries.in_fold(5, 0).cast("int"))
    )
    repartitioned_df = docs.repartition(7)
    assert to_multiset(
        docs.select("doc_id", queries.learned_quality(docs, labels))
    ) == to_multiset(
        repartitioned_df.select(
            "doc_id", queries.learned_quality(repartitioned_df, flipped_labels)
        )
    )


def test_scores_match_weighted_knn_average(tables, corpus_rows):
    synthetic_labels = tables[0].selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    model = fit_neighbour_model(
        tables[0], synthetic_labels, max_examples=150, dimensions=10, neighbours=7
    )
    assert model.examples.shape == (150, 10)
    texts = [row[1] for row in corpus_rows[:300]]
    for text, score in zip(texts, model.scores(pa.array(texts)), strict=True):
        vector = term_frequencies(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        neighbour_indices = np.argsort(similarities)[-7:]
        weights = similarities[neighbour_indices] ** model.sharpness
        assert score == pytest.approx(
            np.average(model.labels[neighbour_indices], weights=weights), abs=1e-8
        )


def test_handles_edge_case_rows_dirty_labels_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 80)),
        (2, "spam " * 80),
        (3, "spam " * 80),
        (4, generate_text(4, 80)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
        (None, 0),
        (77, 0),
        (9000, 0),
        (9100, 1),
        (9003, 5),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = fit_neighbour_model(docs, labels, neighbours=1)
    assert sorted(model.labels) == [0, 0.5, 1, 1]
    scores = dict(docs.select("doc_id", quality_score("text", model)).collect())
    assert (scores[1], scores[2], scores[4], scores[9000], scores[9001]) == (
        1,
        0.5,
        1,
        0.625,
        0.625,
    )
    assert all(0 <= score <= 1 for score in scores.values())

    empty_model = fit_neighbour_model(documents(spark, []), labels)
    assert to_multiset(docs.select(quality_score("text", empty_model))) == {
        (0.5,): len(rows)
    }
    assert documents(spark, []).select(quality_score("text", model)).collect() == []
