"""Tests for the byte counts reported by the repeated span removal query, using synthetic text."""

from riskmart.llm import queries
from tests.llm.corpus import documents


def test_applies_byte_threshold_and_reports_original_size(spark, tmp_path):
    short_span, long_span, unique_text = (
        " ".join(f"{prefix}{i:02}" for i in range(60))
        for prefix in ("abc", "passage", "unshared")
    )
    texts = [
        f"<{short_span}>",
        f"[{short_span}]",
        f"<{long_span}>",
        f"[{long_span}]",
        unique_text,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = sorted(queries.repeated_span_removal(spark, str(tmp_path)).collect())
    assert len(short_span) < 400 <= len(long_span)
    assert [row.n_bytes for row in report] == list(map(len, texts))
    assert [row.n_removed for row in report] == [
        0,
        0,
        len(long_span),
        len(long_span),
        0,
    ]
