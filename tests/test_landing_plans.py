"""Tests that streaming ingestion writes monthly partitions without a shuffle, using synthetic ledger rows."""

from riskmart.sources.csv_files import get_extract_path, stream_extract, write_csv
from riskmart.sources.monthly_table import MonthlyTable
from riskmart.sources.schemas import LOANS
from riskmart.streaming.datamart import stream_to_bronze
from tests.builders import make_source_df, month, get_physical_plan


def test_stream_to_bronze_does_not_shuffle(spark, mart, tmp_path, monkeypatch):
    rows = [{"loan_id": str(m), "snapshot_date": str(month(m))} for m in (1, 2, 3)]
    write_csv(
        make_source_df(spark, LOANS, rows), get_extract_path(str(tmp_path), LOANS)
    )
    plans, writer_fn = [], MonthlyTable._writer
    monkeypatch.setattr(
        MonthlyTable,
        "_writer",
        lambda table, df: plans.append(get_physical_plan(df)) or writer_fn(table, df),
    )

    stream_to_bronze(
        mart, LOANS, stream_extract(spark, str(tmp_path), LOANS)
    ).awaitTermination()

    assert len(plans) == 1 and "Exchange" not in plans[0]
    bronze_rows = mart.bronze[LOANS].read().select("loan_id", "snapshot_date").collect()
    assert sorted(bronze_rows) == [(str(m), month(m)) for m in (1, 2, 3)]
