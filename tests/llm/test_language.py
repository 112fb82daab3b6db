from collections import Counter
from zlib import crc32

import pytest
import regex

from riskmart.llm import queries
from riskmart.llm.language import identify_languages, learn_profiles
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def ranked(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        counts.update(
            [
                *word,
                *(
                    f" {word} "[i : i + n]
                    for n in (2, 3)
                    for i in range(len(word) + 3 - n)
                ),
            ]
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_predictions_match_reference_out_of_place_distance(spark, corpus_rows):
    train_rows, size = corpus_rows[:60], 80
    languages = sorted({row[2] for row in train_rows})
    profiles = [
        ranked([row[1] for row in train_rows if row[2] == lang], size)
        for lang in languages
    ]
    snippets = [(row[0], row[1][: 5 + row[0] % 90]) for row in corpus_rows[60:260]]
    predictions = identify_languages(
        documents(spark, snippets), learn_profiles(documents(spark, train_rows), size)
    ).collect()
    assert len(predictions) == len(snippets)
    for doc_id, language, score in predictions:
        doc_profile = list(enumerate(ranked([dict(snippets)[doc_id]], size)))
        distances = [
            sum(
                abs(profile.index(g) - rank) if g in profile else size
                for rank, g in doc_profile
            )
            for profile in profiles
        ]
        assert language == languages[distances.index(min(distances))]
        assert score == pytest.approx(1 - min(distances) / sorted(distances)[1])


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir, corpus_rows):
    predictions = {
        row.doc_id: row
        for row in queries.language_predictions(spark, corpus_dir).collect()
    }
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions.values()
    )
    correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang, _ in corpus_rows
        if predictions[doc_id].held_out
    ]
    assert len(correct) > 200 and sum(correct) / len(correct) > 0.95


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    empty_df = documents(spark, [])
    predictions = identify_languages(docs, learn_profiles(docs)).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred != "en"} == {
        9000,
        9001,
        9002,
        9004,
    }
    assert {
        row[1:] for row in identify_languages(docs, learn_profiles(empty_df)).collect()
    } == {("und", 0.0)}
    assert identify_languages(empty_df, learn_profiles(docs)).collect() == []


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(
            documents(spark, [(1, "a", "en", "s"), (2, "b", "de", "s")]),
            max_languages=1,
        )
