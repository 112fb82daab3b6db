-- uses: silver_loans, completed_loans
WITH labelled AS (
    SELECT dpd_threshold, mob, outcome, coalesce(dpd >= dpd_threshold, false)::INT AS label
    FROM silver_loans
    JOIN (SELECT loan_id, max(dpd_flag) AS outcome FROM completed_loans GROUP BY loan_id) USING (loan_id),
         unnest([30, 60, 90]) AS t(dpd_threshold)
    WHERE mob BETWEEN 1 AND 9
)
SELECT format('{}dpd_{}mob', dpd_threshold, mob) AS label_def, dpd_threshold, mob, count(*) AS row_count,
       avg(label) AS bad_rate,
       count(*) FILTER (outcome = 1) AS final_bads, count(*) FILTER (outcome = 1 AND label = 1) AS caught,
       caught / nullif(final_bads, 0) AS capture_rate, count(*) FILTER (outcome = 0 AND label = 1) AS cured
FROM labelled
GROUP BY dpd_threshold, mob
