-- Each promotion with the day on which the next one ended it.
SELECT *, lead(promoted_on, 1, DATE '9999-12-31') OVER (ORDER BY promoted_on) AS replaced_on
FROM (
    SELECT model_version, model_type, train_date, run_date AS promoted_on
    FROM promotion_log
    JOIN model_bank ON challenger = model_version
    WHERE promoted
    QUALIFY line_no = max(line_no) OVER (PARTITION BY run_date)
)
