"""Tests comparing each exact query with an independent SQL reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from riskmart.queries import (
    accuracy,
    datamart,
    expected,
    explanation,
    governance,
    portfolio,
    quality,
    stability,
    streams,
    training_data,
)
from tests.comparison import assert_same_rows

QUERY_MODULES = (
    datamart,
    quality,
    portfolio,
    training_data,
    governance,
    accuracy,
    stability,
    explanation,
    streams,
)
EXACT_QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if name in expected.names()
    and getattr(function, "__module__", None) == module.__name__
}


@pytest.fixture(scope="module")
def results(request, spark, book_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda query: query(spark, book_dir).toArrow(), EXACT_QUERIES[name]
        )
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.000001]},
        {"key": ["b", "a"], "value": [1.0, 2.0]},
        {"key": ["a", None], "value": [1.0, 2.0]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a", "b", "b"], "value": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["a", "b"], "value": [1.0, 2.0]}), pa.table(other)
        )
