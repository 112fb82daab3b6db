"""DataFrame union helpers."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from riskmart.functions.literals import literal


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(
    tables: Mapping[str, DataFrame],
    name_column: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to each table and union the results, with the table name as the first column."""
    return union_by_name(
        transform(df).selectExpr(f"{literal(name)} AS {name_column}", "*")
        for name, df in tables.items()
    )
