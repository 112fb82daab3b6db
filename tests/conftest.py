import os
from pathlib import Path

import pytest

from riskmart.plans.mart import DataMart
from riskmart.queries import expected
from riskmart.queries.book import LoanBook
from riskmart.session import build_session
from tests.awkward_book import write_edge_case_book
from tests.comparison import run_sql


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 loan books."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def book_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest loan book with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("book")
    write_edge_case_book(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def book(spark, book_dir) -> LoanBook:
    return LoanBook(spark, book_dir)


@pytest.fixture(scope="session")
def exact(book_dir):
    """Return a function that computes a named expected result for the test loan book as a pandas DataFrame."""
    return lambda name: run_sql(expected.build_statement(name), book_dir).to_pandas()


@pytest.fixture
def mart(spark, tmp_path) -> DataMart:
    return DataMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
