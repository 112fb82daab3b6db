"""Tests comparing sketch-based approximate queries with exact results."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from riskmart.operators.histogram import compute_approx_quantiles
from riskmart.queries import quality, stability
from tests.brute_force import assert_approx_quantile


def test_weighted_quantiles_are_within_rank_error_bound(spark):
    rng = np.random.default_rng(3)
    input_pdf = pd.DataFrame(
        {
            "value": rng.lognormal(size=60_000).round(3),
            "copies": rng.zipf(2, 60_000).clip(0, 10**5),
        }
    )
    input_pdf.loc[::50, "value"] = None
    probabilities = [Fraction(step, 200) for step in range(201)]
    actual = compute_approx_quantiles(
        spark.createDataFrame(pa.Table.from_pandas(input_pdf)).repartition(5),
        [],
        probabilities,
    ).first()
    values = input_pdf.value.repeat(input_pdf.copies)
    assert (actual.n, actual.null_rows) == (values.count(), values.isna().sum())
    assert (actual.quantiles[0], actual.quantiles[-1]) == (values.min(), values.max())
    for probability, quantile in zip(probabilities, actual.quantiles, strict=True):
        assert_approx_quantile(values.dropna(), float(probability), quantile)


def reference_decile_psi(
    deciles: list[float], baseline: pd.Series, current: pd.Series
) -> float:
    edges = np.unique([baseline.min(), *deciles, baseline.max()])[1:-1]
    bin_ids = (
        np.where(sample.isna(), 11, np.searchsorted(edges, sample + 1e-9, "right"))
        for sample in (baseline, current)
    )
    baseline_shares, current_shares = (
        np.maximum(np.bincount(ids, minlength=12) / len(ids), 1e-4) for ids in bin_ids
    )
    return (
        (current_shares - baseline_shares) * np.log(current_shares / baseline_shares)
    ).sum()


def test_table_profile(spark, book_dir, exact):
    ingested = (
        exact("delivered_rows")
        .dropna(subset="snapshot_date")
        .replace({"customer_id": {"": None}})
    )
    actual = quality.approx_table_profile(spark, book_dir).collect()
    assert len(actual) == len(ingested.groupby(["source_table", "snapshot_date"]))
    for row in actual:
        to_date = ingested[
            (ingested.source_table == row.source_table)
            & (ingested.snapshot_date <= row.snapshot_date)
        ]
        current_month = to_date[to_date.snapshot_date == row.snapshot_date]
        assert row.row_count == len(current_month)
        expected = current_month.customer_id.nunique(), to_date.customer_id.nunique()
        assert (row.customers, row.customers_to_date) == pytest.approx(
            expected, rel=0.05, abs=2
        )
