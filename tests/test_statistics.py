"""Tests for ranks, quantiles, AUC and the population stability index (PSI) against NumPy reference implementations."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from riskmart.functions.status import psi_status
from riskmart.models import preprocessing
from riskmart.operators import accuracy, calibration, distributions, psi
from riskmart.operators.brackets import compress_for_quantiles
from riskmart.operators.histogram import Histogram
from tests.brute_force import assert_approx_quantile, pairwise_auc, brute_force_ks
from tests.builders import month, table

draw = np.random.default_rng(3)

SAMPLES = {
    "smooth": draw.normal(size=3001),
    "bunched": 0.5 + draw.random(2000) * 1e-7,
    "hot value": np.concatenate([np.zeros(1000), draw.exponential(size=2000)]),
    "eleven values": draw.integers(0, 11, 500).astype(float),
    "ten values": draw.integers(0, 10, 500).astype(float),
    "rare extremes": np.concatenate([np.full(900, 5.0), np.arange(20.0)]),
    "constant": np.full(7, 0.1),
    "pair": np.array([-1.0, 3.0]),
}


@pytest.fixture(autouse=True)
def many_slices(configure):
    """Disable AQE partition coalescing so small inputs use all shuffle partitions, as large inputs do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_values_df(spark, samples, nulls=0):
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values.tolist(), *[None] * nulls]
    ]
    return table(spark, "name string, value double", rows)


def test_single_large_group_is_partitioned_evenly(spark):
    cells = Histogram.of(
        make_values_df(spark, {"only": SAMPLES["bunched"]}), ["name"]
    ).cells
    sizes = [row["count"] for row in cells.groupBy("slice").count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 2000 / 4


def test_exact_quantiles(spark):
    probs = [Fraction(percent, 100) for percent in (0, 1, 30, 50, 99, 100)]
    actual = (
        Histogram.of(make_values_df(spark, SAMPLES, nulls=3), ["name"])
        .quantiles(probs)
        .collect()
    )
    assert len(actual) == len(SAMPLES)
    for row in actual:
        assert row.quantiles == pytest.approx(
            np.quantile(SAMPLES[row.name], list(map(float, probs))), abs=1e-12
        )
        assert row.distinct_values == len(set(SAMPLES[row.name]))


def test_exact_auc_and_ks(spark):
    labels = {name: np.arange(len(scores)) % 2 for name, scores in SAMPLES.items()}
    labels["smooth"] = (SAMPLES["smooth"] + draw.normal(size=3001) > 1).astype(int)
    rows = [
        (name, *pair)
        for name in SAMPLES
        for pair in zip(labels[name].tolist(), SAMPLES[name], strict=True)
    ]
    for row in accuracy.compute_discrimination(
        table(spark, "name string, label int, score double", rows), ["name"]
    ).collect():
        assert row.auc == pytest.approx(
            pairwise_auc(labels[row.name], SAMPLES[row.name])
        )
        assert row.ks == pytest.approx(
            brute_force_ks(labels[row.name], SAMPLES[row.name])
        )


def test_auc_handles_ties_inverted_scores_single_class_and_null_group(spark):
    rows = [
        (None, 0, 0.1),
        (None, 0, 0.5),
        (None, 1, 0.5),
        (None, 1, 0.9),
        (None, 1, None),
    ]
    rows += [("inverted", 1, 0.1), ("inverted", 0, 0.9), ("all good", 0, 0.3)]
    actual_df = accuracy.compute_discrimination(
        table(spark, "name string, label int, score double", rows), ["name"]
    )
    assert set(actual_df.collect()) == {
        (None, 4, 2, 0.875, 0.75, 0.5),
        ("inverted", 2, 1, 0.0, -1.0, 0.0),
        ("all good", 1, 0, None, None, None),
    }


def test_approx_auc_is_within_error_bound(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "id % 4 AS kind", "randn(1) AS risk", "randn(2) AS luck"
    )
    df = df.selectExpr(
        "kind",
        "int(risk + luck > IF(kind = 3, 4.5, 1)) AS label",
        "CASE kind WHEN 1 THEN 0.5 + risk * 1e-9 WHEN 2 THEN floor(risk) ELSE risk END AS score",
    )
    exact_metrics = (
        accuracy.compute_discrimination(df, ["kind"]).orderBy("kind").collect()
    )
    approx_metrics = (
        accuracy.compute_approx_discrimination(df, ["kind"]).orderBy("kind").collect()
    )
    for expected, actual in zip(exact_metrics, approx_metrics, strict=True):
        assert (actual.n, actual.bads) == (expected.n, expected.bads)
        assert (actual.auc, actual.ks) == pytest.approx(
            (expected.auc, expected.ks), abs=0.002
        )


def test_tied_scores_share_a_decile(spark):
    scores = make_values_df(spark, SAMPLES).withColumnRenamed("value", "score")
    for name, group in (
        calibration.with_deciles(scores, ["name"]).toPandas().groupby("name")
    ):
        expected = (
            pd.qcut(group.score, 10, labels=False, duplicates="drop").fillna(0) + 1
        )
        assert group.decile.tolist() == expected.tolist(), name


def test_calibration_table_is_empty_for_empty_input(spark):
    assert (
        calibration.build_calibration_table(
            table(spark, "score double, label int", [])
        ).collect()
        == []
    )


def test_approx_calibration_is_exact_given_its_bin_edges(spark):
    outcomes = make_values_df(spark, SAMPLES).selectExpr(
        "name", "value AS score", "int(value > 0.5) AS label"
    )
    for name, group in (
        calibration.build_approx_calibration_table(outcomes, ["name"])
        .toPandas()
        .groupby("name")
    ):
        group = group.sort_values("decile")
        scores = SAMPLES[name]
        assert group.decile.tolist() == list(range(1, 11))
        assert group.upper_edge.iloc[-1] == scores.max()
        deciles = np.searchsorted(group.upper_edge, scores) + 1
        for row in group.itertuples():
            bin_scores = pd.Series(scores[deciles == row.decile])
            assert_approx_quantile(scores, row.decile / 10, row.upper_edge)
            assert (row.total_rows, row.n) == (len(scores), len(bin_scores))
            assert (row.predicted, row.actual) == pytest.approx(
                (bin_scores.mean(), (bin_scores > 0.5).mean()), nan_ok=True
            )


def reference_psi(baseline, current, nulls, quantiles):
    """Compute PSI directly from bin counts, given the baseline quantiles and each sample's null count."""
    distinct_values = np.unique(baseline)
    edges = np.unique(quantiles)[1:-1]
    proportions = []
    for values, null_count in zip((baseline, current), nulls, strict=True):
        if len(distinct_values) <= 10:
            counts = [
                *((values == value).sum() for value in distinct_values),
                (~np.isin(values, distinct_values)).sum(),
            ]
        else:
            counts = np.histogram(values + 1e-9, [-np.inf, *edges, np.inf])[0]
        proportions.append(
            np.clip(
                np.append(counts, null_count) / (len(values) + null_count), 1e-4, None
            )
        )
    return (
        (proportions[1] - proportions[0]) * np.log(proportions[1] / proportions[0])
    ).sum()


@pytest.mark.parametrize("binning", [psi.exact_bins, psi.sketched_bins])
def test_psi_matches_reference(spark, binning):
    baselines = SAMPLES | {"all null": np.array([])}
    drifted = {
        name: np.append(values[::2] * 1.5, 1.0) for name, values in baselines.items()
    }
    bins = binning(make_values_df(spark, baselines, nulls=2), ["name"])
    unchanged_df = make_values_df(spark, baselines, nulls=2).selectExpr(
        "*", "false AS moved"
    )
    current_df = (
        make_values_df(spark, drifted, nulls=9)
        .selectExpr("*", "true AS moved")
        .union(unchanged_df)
    )
    actual = psi.compare_to_baseline(current_df, bins, ["name"], ["moved"]).collect()
    assert len(actual) == 2 * len(baselines)
    for row in actual:
        values = baselines[row.name]
        assert row.is_discrete == (len(set(values)) <= 10)
        for i, quantile in enumerate(row.quantiles or []):
            assert_approx_quantile(values, i / 10, quantile)
        expected = (
            reference_psi(values, drifted[row.name], (2, 9), row.quantiles or [])
            if row.moved
            else 0
        )
        assert row.psi == pytest.approx(expected), row.name


def test_baseline_compression_preserves_bin_assignments(spark):
    boundary = 1 + 2.0**-9
    baselines = {
        "just below the median": np.r_[
            np.linspace(0, 1, 99), boundary - 2e-10, [boundary + 2e-10] * 3, 2:102
        ],
        "eleven values in ten brackets": np.r_[
            np.repeat(np.arange(9.0), 111), 0.5, 0.5001
        ],
    }
    for row in psi.exact_bins(make_values_df(spark, baselines), ["name"]).collect():
        values = baselines[row.name]
        assert not row.is_discrete and row.quantiles == pytest.approx(
            np.quantile(values, np.arange(11) / 10), 1e-12
        )
        counts = np.histogram(values + 1e-9, [-np.inf, *row.cuts, np.inf])[0].tolist()
        assert row.baseline_counts[: len(counts)] == counts


def test_psi_status_thresholds(spark):
    psi_df = table(spark, "psi double", [(0.099,), (0.10,), (0.25,), (0.251,)])
    assert [row[0] for row in psi_df.selectExpr(psi_status("psi")).collect()] == [
        "ok",
        "watch",
        "watch",
        "act",
    ]


@pytest.mark.parametrize(
    "fit", [preprocessing.exact_statistics, preprocessing.sketched_statistics]
)
def test_preprocessing_statistics(spark, fit):
    samples = SAMPLES | {"far from zero": 1e9 + draw.normal(size=500)}
    for row in fit(make_values_df(spark, samples, nulls=40), ["name"]).collect():
        values = samples[row.name]
        for prob, actual in (
            (0.01, row.cap_low),
            (0.5, row.fill_value),
            (0.99, row.cap_high),
        ):
            assert_approx_quantile(values, prob, actual)
        processed = np.append(
            values.clip(row.cap_low, row.cap_high), [row.fill_value] * 40
        )
        assert (row.n, row.null_rows) == (len(processed), 40)
        assert (row.center, row.spread) == pytest.approx(
            (processed.mean(), processed.std() if np.ptp(processed) else 1)
        )


def test_weighted_exact_statistics_match_expanded_values(spark):
    rng = np.random.default_rng(4)
    samples = SAMPLES | {
        "crowded brackets": rng.uniform(-1.2, -1, 3000),
        "all magnitudes": rng.normal(size=900) * 10.0 ** rng.integers(-320, 100, 900),
        "outliers": np.append(
            rng.normal(size=2000), [-np.inf, -1e300, -0.0, 0.0, 1e200, 1.7e308, np.inf]
        ),
    }
    weights = {
        name: rng.integers(1, 5, len(values)) for name, values in samples.items()
    }
    rows = [
        (name, float(value), int(n))
        for name in samples
        for value, n in zip(samples[name], weights[name])
    ]
    weighted_df = table(spark, "name string, value double, copies bigint", rows)
    probs = [Fraction(1, 3), Fraction(7, 8)]
    actual = preprocessing.exact_statistics(weighted_df, ["name"], probs).collect()
    assert len(actual) == len(samples)
    for row in actual:
        values = np.repeat(samples[row.name], weights[row.name])
        quantiles = np.quantile(values, [0.01, 0.99, 0.5, *map(float, probs)])
        np.testing.assert_allclose(
            [row.cap_low, row.cap_high, row.fill_value, *row.further_quantiles],
            quantiles,
            1e-9,
        )
        clipped = values.clip(*quantiles[:2])
        moments = clipped.mean(), clipped.std() if np.ptp(clipped) else 1
        np.testing.assert_allclose(
            (row.center, row.spread), moments, 1e-9, err_msg=row.name
        )


def test_quantile_compression_reduces_rows_and_preserves_total_weight(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS name", "IF(id % 3 = 0, 1, exp(randn(5))) AS value"
    )
    compressed = compress_for_quantiles(
        df, ["name"], [Fraction(1, 100), Fraction(3, 4)]
    ).toPandas()
    assert compressed.copies.sum() == 300_000 and len(compressed) < 4000


def test_describe_includes_all_null_features(spark):
    df = table(spark, "once double, never double", [(2.0, None), (None, None)])
    assert sorted(distributions.describe(df, ["once", "never"]).collect()) == [
        ("never", 0, *[None] * 9),
        ("once", 1, 2.0, None, *[2.0] * 7),
    ]


def test_approx_percentiles(spark):
    samples = SAMPLES | {"large": draw.lognormal(size=150_000)}
    for row in distributions.compute_approx_percentiles(
        make_values_df(spark, samples, nulls=3), ["value"], ["name"]
    ).collect():
        assert (row.n, row.null_rows) == (len(samples[row.name]), 3)
        for name, prob in distributions.PERCENTILES.items():
            assert_approx_quantile(samples[row.name], prob, row[name])
