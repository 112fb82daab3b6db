-- uses: silver_attributes, gold_label_store
-- Performance per occupation and, with a null occupation, overall. Statuses are worked out month after month.
WITH RECURSIVE pairs AS (
    SELECT unnest([NULL, coalesce(a.occupation, 'Unknown')]) AS occupation, l.snapshot_date,
           s.snapshot_date AS cohort_month,
           model_version, score, label
    FROM issued_scores s
    LEFT JOIN (SELECT customer_id, snapshot_date, min(occupation) AS occupation FROM silver_attributes GROUP BY ALL) a
        USING (customer_id, snapshot_date)
    JOIN gold_label_store l ON l.loan_id = s.loan_id AND l.snapshot_date = s.snapshot_date + INTERVAL 6 MONTH
), ranked AS (
    SELECT *, (rank() OVER falling + count(*) OVER falling) / 2 AS midrank,
           sum(label) OVER falling / nullif(sum(label) OVER cohort, 0)
               - sum(1 - label) OVER falling / nullif(sum(1 - label) OVER cohort, 0) AS lead,
           count(*) OVER (PARTITION BY occupation, snapshot_date, model_version) AS version_rows
    FROM pairs
    WINDOW cohort AS (PARTITION BY occupation, snapshot_date), falling AS (cohort ORDER BY score DESC)
), graded AS (
    SELECT occupation, snapshot_date, cohort_month,
           first(model_version ORDER BY version_rows DESC, model_version) AS scoring_model_version,
           count(*) AS n, avg(label) AS bad_rate,
           1 - (sum(midrank * label) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc,
           2 * auc - 1 AS gini, max(lead) AS ks
    FROM ranked
    GROUP BY occupation, snapshot_date, cohort_month
), gaps AS (
    SELECT graded.*, results.auc_test AS expected_auc, expected_auc - auc AS auc_gap,
           CASE WHEN auc_gap > 0.08 THEN 'act' WHEN auc_gap > 0.05 THEN 'watch' ELSE 'ok' END AS band,
           row_number() OVER (PARTITION BY occupation ORDER BY snapshot_date) AS turn
    FROM graded
    LEFT JOIN model_bank ON model_version = scoring_model_version
), walked AS (
    SELECT *, band AS status, NULL::DOUBLE AS previous_auc FROM gaps WHERE turn = 1
    UNION ALL
    SELECT g.*,
           CASE WHEN g.band = 'watch' AND w.status = 'watch' AND g.snapshot_date = w.snapshot_date + INTERVAL 1 MONTH
                THEN 'act' ELSE g.band END,
           CASE WHEN g.snapshot_date = w.snapshot_date + INTERVAL 1 MONTH THEN w.auc END
    FROM walked w
    JOIN gaps g ON g.occupation IS NOT DISTINCT FROM w.occupation AND g.turn = w.turn + 1
)
SELECT * EXCLUDE (band, turn), (previous_auc - auc) / nullif(previous_auc, 0) AS mom_drop_pct,
       coalesce(mom_drop_pct > 0.05, false) OR status = 'act' AS alert
FROM walked
