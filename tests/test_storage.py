from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from riskmart.errors import MissingSourceError
from riskmart.months import month_range
from riskmart.plans.progress import ProgressLog
from riskmart.scratch import create_scratch_folder, get_shared_folder
from riskmart.sources.csv_files import read_csv, read_extracts, write_csv
from riskmart.sources.monthly_table import MonthlyTable
from tests.awkward_book import EDGE_CASE_STRINGS
from tests.builders import data_files, month, table


@pytest.fixture(params=["parquet", "csv", "json"])
def stored(request, spark, tmp_path):
    return MonthlyTable(
        spark,
        str(tmp_path / "table"),
        {"snapshot_date": "date", "note": "string"},
        request.param,
    )


def make_notes_df(spark, **months_by_note: list[int]):
    rows = [
        (month(number), note)
        for note, month_numbers in months_by_note.items()
        for number in month_numbers
    ]
    return table(spark, "snapshot_date date, note string", rows)


def collect_sorted_notes(df) -> list[tuple[int, str]]:
    return sorted((row.snapshot_date.month, row.note) for row in df.collect())


def test_month_range_is_inclusive_and_empty_when_reversed():
    assert month_range(date(2023, 12, 15), date(2024, 2, 1)) == [
        month(0),
        month(1),
        month(2),
    ]
    assert month_range(month(2), month(1)) == []


def test_empty_table_is_readable(spark, stored):
    assert stored.read().dtypes == list(stored.columns.items())
    stored.replace(make_notes_df(spark), [month(1)])
    assert stored.stored_months() == [month(1)]
    assert (
        collect_sorted_notes(stored.read())
        == collect_sorted_notes(stored.read([month(1)]))
        == []
    )


def test_replace_overwrites_only_requested_partitions(spark, stored):
    stored.replace(make_notes_df(spark, old=[1, 2, 3]))
    january_files = data_files(f"{stored.path}/snapshot_date=2024-01-01")
    for _ in range(2):
        stored.replace(make_notes_df(spark, new=[1, 2]), [month(2), month(3), month(4)])
        assert collect_sorted_notes(stored.read()) == [(1, "old"), (2, "new")]
    assert data_files(f"{stored.path}/snapshot_date=2024-01-01") == january_files
    assert stored.stored_months() == [month(1), month(2), month(3), month(4)]


def test_failed_write_preserves_existing_rows(spark, stored):
    stored.replace(make_notes_df(spark, old=[1]))
    failing_df = (
        make_notes_df(spark, new=[1])
        .repartition(1)
        .selectExpr("snapshot_date", "string(raise_error(note)) AS note")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        stored.replace(failing_df, [month(1)], regroup=False)
    assert collect_sorted_notes(stored.read()) == [(1, "old")]


def test_reads_prune_unrequested_partitions(spark, tmp_path):
    monthly_table = MonthlyTable(
        spark, str(tmp_path), {"snapshot_date": "date", "note": "string"}
    )
    monthly_table.replace(make_notes_df(spark, row=[1, 2, 4, 5, 6]))
    for file in data_files(f"{monthly_table.path}/snapshot_date=2024-06-01"):
        file.write_text("deliberately not Parquet")
    assert collect_sorted_notes(monthly_table.read([month(2)])) == [(2, "row")]
    assert collect_sorted_notes(monthly_table.read_up_to(month(2))) == [
        (1, "row"),
        (2, "row"),
    ]
    assert collect_sorted_notes(monthly_table.read_lookback(month(5), 3)) == [
        (2, "row"),
        (4, "row"),
    ]


def test_append_batch_is_idempotent(spark, stored):
    stored.append_batch(make_notes_df(spark, first=[1, 1]), 0)
    for _ in range(2):
        stored.append_batch(make_notes_df(spark, second=[1, 2]), 1)
    assert collect_sorted_notes(stored.read()) == [
        (1, "first"),
        (1, "first"),
        (1, "second"),
        (2, "second"),
    ]


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    values = [
        *EDGE_CASE_STRINGS,
        "x" * 50_000,
        "\r",
        "\n",
        "\r\n",
        ' "a" ',
        "\ufeffmark",
        "nul\0byte",
        "\0",
        "first",
    ]
    rows = [(first, second) for first in values for second in (first, None)]
    write_csv(table(spark, "first string, second string", rows), str(tmp_path))
    actual_rows = read_csv(
        spark, str(tmp_path), {"first": "string", "second": "string"}
    ).collect()
    assert sorted(map(tuple, actual_rows), key=repr) == sorted(
        ((a or None, b or None) for a, b in rows), key=repr
    )


def test_read_csv_infers_schema_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "rates.csv").write_bytes(b"grade,rate\r\nA,1.5\r\n")
    assert read_csv(spark, str(tmp_path)).collect() == [("A", 1.5)]


def test_read_csv_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("second,first\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(
            spark, str(tmp_path), {"first": "string", "second": "string"}
        ).collect()


def test_read_extracts_error_lists_missing_sources(spark, tmp_path):
    (tmp_path / "loan_daily.csv").write_text("")
    (tmp_path / "clickstream.csv").mkdir()
    with pytest.raises(
        MissingSourceError,
        match="for: customer_attributes, customer_financials, clickstream",
    ):
        read_extracts(spark, str(tmp_path))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")
    assert first_path != second_path
    assert Path(first_path).parent == Path(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_interrupted_job_resumes_from_first_incomplete_stage_and_month(spark, tmp_path):
    progress = ProgressLog(spark, str(tmp_path / "progress"))

    def run(month_numbers, resume, failing=None):
        calls = []

        def run_stage(name, months):
            if name == failing:
                raise InterruptedError
            calls.append((name, [snapshot_date.month for snapshot_date in months]))

        stages = {
            name: lambda months, name=name: run_stage(name, months)
            for name in ("load", "clean")
        }
        progress.run(stages, list(map(month, month_numbers)), resume=resume)
        return calls

    with pytest.raises(InterruptedError):
        run([1, 2], resume=True, failing="clean")
    assert run([1, 2, 3], resume=True) == [("load", [3]), ("clean", [1, 2, 3])]
    assert run([1, 2, 3], resume=True) == []
    with pytest.raises(InterruptedError):
        run([2], resume=False, failing="load")
    assert run([1, 2, 3], resume=True) == [("load", [2, 3]), ("clean", [2, 3])]
