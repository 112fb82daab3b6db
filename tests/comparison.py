"""Compare Spark and DuckDB results, ignoring row order and floating-point error."""

from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskmart.sources.schemas import SOURCES

TABLES = (
    *(source.name for source in SOURCES),
    "issued_scores",
    "model_bank",
    "promotion_log",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the loan book in ``data_dir``."""
    with (
        TemporaryDirectory() as spill_dir,
        duckdb.connect(
            config={"memory_limit": "10GB", "temp_directory": spill_dir}
        ) as connection,
    ):
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by floats rounded to a precision that both engines agree on."""
    scalar_columns = [
        name
        for name in sorted(table.column_names)
        if not pa.types.is_list(table[name].type)
    ]
    exact_columns = {
        name: table[name]
        for name in scalar_columns
        if not pa.types.is_floating(table[name].type)
    }
    sort_keys = pa.table(
        exact_columns
        | {
            name: pc.round(table[name], 8)
            for name in scalar_columns
            if name not in exact_columns
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _assert_same_values(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    if pa.types.is_list(actual.type):
        _assert_same_values(
            f"{name} sizes",
            pc.list_value_length(actual),
            pc.list_value_length(expected),
        )
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        assert actual.is_null().equals(
            expected.is_null()
        ), f"{name} is null in other rows"
        np.testing.assert_allclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
        )
    elif not actual.equals(expected):
        pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
        raise AssertionError(
            f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and multiset of rows."""
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])
