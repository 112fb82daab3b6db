"""Streaming output must match the batch results when input arrives incrementally, with a restart after each load."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskmart.errors import DataCheckError
from riskmart.queries.book import LoanBook
from riskmart.sources.csv_files import get_extract_path, stream_extract
from riskmart.sources.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from riskmart.streaming import datamart, models
from tests.builders import data_files, month

STREAMED_TABLES = (
    "loan_daily",
    "customer_attributes",
    "customer_financials",
    "clickstream",
    "issued_scores",
)


def write_input_batch(book_dir: str, inbox: Path, batch_id: int) -> None:
    """Write one of two batches of each table to ``inbox``. Rows are in random order, so any month may arrive late."""
    for name in STREAMED_TABLES:
        rows = pq.read_table(f"{book_dir}/{name}.parquet")
        split_index = rows.num_rows * 2 // 3
        (inbox / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            rows[split_index:] if batch_id else rows[:split_index],
            inbox / f"{name}.parquet" / f"{batch_id}.parquet",
        )


def label_store(book, inbox):
    mart = book.mart()
    return lambda: datamart.label_ledger(mart, inbox.arriving(LOANS)), mart.labels.read


def vintage_curves(book, inbox):
    mart = book.mart()
    return (
        lambda: datamart.track_vintages(mart, inbox.arriving(LOANS)),
        datamart.get_vintage_table(mart).read,
    )


def clickstream_lookback(book, inbox):
    mart = book.mart()
    return lambda: datamart.track_lookback(
        mart, inbox.arriving(CLICKSTREAM)
    ), lambda: datamart.read_current_lookback(mart)


def profile_join(book, inbox):
    mart = book.mart()
    streams = inbox.arriving(ATTRIBUTES), inbox.arriving(FINANCIALS)
    return (
        lambda: datamart.join_profiles(mart, *streams),
        datamart.get_profile_table(mart).read,
    )


def scoring(book, inbox):
    mart = book.mart("bank", "decisions")
    for source in (ATTRIBUTES, FINANCIALS, CLICKSTREAM):
        mart.silver[source].replace(book.silver(source))
    return (
        lambda: models.score_originations(mart, inbox.arriving(LOANS)),
        mart.predictions.read,
    )


def score_drift(book, inbox):
    mart = book.mart("labels", "features", "bank", "decisions")
    return (
        lambda: models.track_score_drift(mart, inbox.arriving_scores()),
        models.get_score_drift_table(mart).read,
    )


def performance_monitor(book, inbox):
    mart = book.mart("bank")
    return (
        lambda: models.track_performance(
            mart, inbox.arriving(LOANS), inbox.arriving_scores()
        ),
        mart.performance.read,
    )


# Each job returns (start_stream, read_output) callables and is named after its expected result.
JOBS = (
    label_store,
    vintage_curves,
    clickstream_lookback,
    profile_join,
    scoring,
    score_drift,
    performance_monitor,
)


@pytest.fixture(scope="module")
def final_tables(spark, book, book_dir, tmp_path_factory):
    def run_job(job, inbox):
        write_input_batch(book_dir, inbox, 0)
        start_stream, read_output = job(book, LoanBook(spark, str(inbox)))
        start_stream().awaitTermination()
        write_input_batch(book_dir, inbox, 1)
        for _ in range(2):
            start_stream().awaitTermination()
        return read_output().toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp("inbox"))
            for job in JOBS
        }


def test_late_batch_appends_without_rewriting_existing_files(
    spark, book_dir, mart, tmp_path
):
    write_input_batch(book_dir, tmp_path, 0)
    clicks = LoanBook(spark, str(tmp_path)).arriving(CLICKSTREAM)
    table = datamart.get_lookback_table(mart)
    datamart.track_lookback(mart, clicks).awaitTermination()
    files_before = data_files(table.path)
    count_before = table.read().count()
    pq.write_table(
        pq.read_table(f"{book_dir}/clickstream.parquet")[-5:],
        tmp_path / "clickstream.parquet/late.parquet",
    )
    datamart.track_lookback(mart, clicks).awaitTermination()
    assert (
        files_before < data_files(table.path)
        and table.read().count() <= count_before + 3 * 5
    )


def test_late_csv_file_appends_to_its_month_partition(spark, mart, tmp_path):
    folder = Path(get_extract_path(str(tmp_path), ATTRIBUTES))
    folder.mkdir()
    # Synthetic customer records.
    batches = [
        'a,"Two\nLines",,,,2024-01-01,2024-01-02',
        "a, Late ,,,,2024-01-01,2024-05-02\nb,,,,,?,2024-05-02",
    ]
    for batch_id, rows in enumerate(batches):
        (folder / f"{batch_id}.csv").write_text(
            f"{','.join(ATTRIBUTES.raw_columns)}\n{rows}\n"
        )
        datamart.stream_to_bronze(
            mart, ATTRIBUTES, stream_extract(spark, str(tmp_path), ATTRIBUTES)
        ).awaitTermination()
    bronze_rows = (
        mart.bronze[ATTRIBUTES]
        .read()
        .select("customer_name", "snapshot_date")
        .collect()
    )
    assert sorted(bronze_rows) == [(" Late ", month(1)), ("Two\nLines", month(1))]


def test_score_drift_is_empty_without_champion(book, mart):
    models.track_score_drift(mart, book.arriving_scores()).awaitTermination()
    assert models.get_score_drift_table(mart).read().isEmpty()


def test_new_stream_rejects_non_empty_target_table(book):
    with pytest.raises(DataCheckError, match="did not write"):
        datamart.label_ledger(book.mart("labels"), book.arriving(LOANS))
