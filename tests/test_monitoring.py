from itertools import product

import pytest

from riskmart.models.champions import Champions
from riskmart.monitoring.drift import DriftMonitor
from riskmart.monitoring.performance import with_alert_status
from riskmart.monitoring.reports import get_first_version_changes
from riskmart.monitoring.stability import (
    measure_stability,
    get_metric_series,
    stability_alerts,
    build_stability_table,
)
from riskmart.operators.features import FEATURE_COLUMNS
from riskmart.sources.local import create_local_dataframe
from tests.builders import month, make_single_feature_model, table

AUC_GAP_BY_STATUS = {"ok": 0.05, "watch": 0.08, "act": 0.081, "unknown": None}


def test_escalation_matches_sequential_reference_for_all_histories(spark):
    histories = list(product([*AUC_GAP_BY_STATUS, "absent"], repeat=5))
    rows, expected = [], {}
    for series, history in enumerate(histories):
        status = None
        for m, band in enumerate(history, 11):
            status = (
                "act"
                if band == status == "watch"
                else "ok" if band == "unknown" else band
            )
            if band != "absent":
                rows.append((series, month(m), 0.7, AUC_GAP_BY_STATUS[band]))
                expected[series, month(m)] = status
    status_df = with_alert_status(
        table(
            spark, "series int, snapshot_date date, auc double, auc_gap double", rows
        ),
        ["series"],
    )
    assert {
        (row.series, row.snapshot_date): row.status for row in status_df.collect()
    } == expected


def test_auc_drop_is_measured_only_against_previous_calendar_month(spark):
    aucs = {1: 0.8, 2: 0.4, 4: 0.0, 5: 0.5, 6: None, 7: 0.1}
    df = table(
        spark,
        "snapshot_date date, auc double, auc_gap double",
        [(month(m), aucs[m], None) for m in aucs],
    )
    actual = (
        with_alert_status(df)
        .orderBy("snapshot_date")
        .select("mom_drop_pct", "alert")
        .collect()
    )
    assert actual == [(None, False), (0.5, True), *[(None, False)] * 4]


def test_missing_clickstream_raises_coverage_alert_without_feature_drift(spark):
    loans = [
        {
            "loan_id": str(m),
            "snapshot_date": month(m),
            "age": 0,
            "fe_1": mean,
            "has_clickstream_history": mean > 0,
        }
        for m, mean in [(1, 50.0), (7, 50.0), (8, 0.0)]
    ]
    labels = table(
        spark, "loan_id string, label int, snapshot_date date", [("1", 0, month(7))]
    )
    champions = Champions({month(7): make_single_feature_model("live", month(7))})
    monitor = DriftMonitor.of(
        create_local_dataframe(spark, loans, FEATURE_COLUMNS), labels, champions
    )
    scores = table(
        spark, "snapshot_date date, score double", [(month(7), 0.5), (month(9), 0.5)]
    )
    metrics = measure_stability(monitor, scores)

    stability = build_stability_table(metrics)
    assert dict(stability.groupBy("snapshot_date").count().collect()) == {
        month(7): 56,
        month(8): 35,
    }
    max_psi_df = get_metric_series(stability, "max_feature_psi").select(
        "metric_value", "status"
    )
    assert max_psi_df.collect() == [(0, "ok"), (0, "act")]
    (alert,) = stability_alerts(metrics).collect()
    assert (
        alert.score_psi,
        alert.top_features,
        alert.score_act,
        alert.coverage_act,
    ) == (None, [], False, True)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin"])
def test_first_version_change_midpoint_is_time_zone_independent(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    versions = table(
        spark,
        "day date, version string",
        zip(map(month, (1, 3, 4, 5)), "aaba", strict=True),
    )
    changes = get_first_version_changes(
        {"changing": versions, "steady": versions.filter("version = 'a'")}
    )
    assert changes.selectExpr("timeline", "string(midpoint)").collect() == [
        ("changing", "2024-03-16 12:00:00")
    ]
