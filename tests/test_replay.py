"""Tests that replaying promotion decisions avoids redundant source scans."""

from riskmart.models import promotion
from riskmart.queries.governance import champion_replay


def test_new_champion_is_evaluated_without_rescanning_sources(
    spark, book_dir, monkeypatch
):
    input_files = []
    evaluate_fn = promotion._test_aucs

    def record_input_files(labelled_df, champions):
        input_files.append(labelled_df.inputFiles())
        return evaluate_fn(labelled_df, champions)

    monkeypatch.setattr(promotion, "_test_aucs", record_input_files)
    champion_replay(spark, book_dir)
    assert input_files and not any(input_files)
