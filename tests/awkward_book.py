"""Build a copy of a loan book with the edge cases its schemas allow. All added text is synthetic test data."""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskmart.sources.schemas import SOURCES

# Deliberately corrupted cell values.
EDGE_CASE_STRINGS = (
    *(None, "", " ", "null", "#note", "__1__", "___", "____"),
    *(
        "0",
        "-0",
        "+6",
        "6.",
        ".5",
        "-.5",
        " 12 ",
        "\t7",
        "7\n",
        "1e3",
        "1d",
        "Infinity",
        "0x1F",
        "٣",
    ),
    *("99999999999", "-2147483648", "2147483648", "2023-02-30", "2024-02-29"),
    *("a,b", "A, and B and C,", '"', '""', 'say "hi", twice', "\\", 'back\\"slash'),
    *("two\nlines", "cr\rlf\r\nend", "😀 ünï"),
)
MALFORMED_MONTHS = (
    "2023-13-01",
    "2023-00-01",
    "2023-05-15",
    "2023-5-01",
    "2023-05-01 ",
    "2023-05-01\n",
    "",
    None,
)
MONTHS_OUTSIDE_PERIOD = ("2022-12-01", "2025-01-01")


def _make_corrupted_rows(rows: list[dict], rng: random.Random) -> list[dict]:
    columns = [name for name in rows[0] if name not in ("snapshot_date", "received_on")]
    # A very large overdue amount would put the first missed date before year 1, which Python dates can't represent.
    cells = [
        (name, text)
        for name in columns
        for text in EDGE_CASE_STRINGS
        if name != "overdue_amt" or len(text or "") < 9
    ]
    cells += [
        ("snapshot_date", text) for text in MALFORMED_MONTHS + MONTHS_OUTSIDE_PERIOD
    ]
    null_row = dict.fromkeys(rows[0]) | {"received_on": date(2024, 12, 24)}
    return [rng.choice(rows) | {name: text} for name, text in cells] + [
        null_row,
        null_row,
    ]


def _make_extra_log_lines(lines: list[dict]) -> list[dict]:
    latest_promotion = max(
        (line for line in lines if line["promoted"]), key=lambda line: line["run_date"]
    )
    first_rejection = min(
        (line for line in lines if not line["promoted"]),
        key=lambda line: line["run_date"],
    )
    extra_lines = [
        latest_promotion | {"promoted": False},
        latest_promotion | {"challenger": "never_saved"},
        latest_promotion | {"promoted": False, "champion_test_auc": None},
        first_rejection
        | {"promoted": True, "run_date": first_rejection["run_date"].replace(day=15)},
    ]
    last_line_no = max(line["line_no"] for line in lines)
    return [
        line | {"line_no": line_no}
        for line_no, line in enumerate(extra_lines, last_line_no + 1)
    ]


def write_edge_case_book(source_dir: Path, output_dir: Path) -> None:
    """Write the book's tables in random row order, adding duplicates, corrupted values and conflicting log lines."""
    rng = random.Random(7)
    for name in (
        *(source.name for source in SOURCES),
        "issued_scores",
        "model_bank",
        "promotion_log",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "promotion_log":
            rows += _make_extra_log_lines(rows)
        elif name == "model_bank":
            for model in rows:
                rng.shuffle(model["inputs"])
                rng.shuffle(model["nodes"])
        elif name == "issued_scores":
            rows += [
                row | {"score": float(rng.random() < 0.5)}
                for row in rng.sample(rows, 20)
            ]
        else:
            rows += rng.sample(rows, len(rows) // 20) + _make_corrupted_rows(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
