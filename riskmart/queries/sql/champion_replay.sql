-- uses: test_month_auc
WITH RECURSIVE challengers AS (
    SELECT row_number() OVER (ORDER BY train_date) AS turn, train_date AS run_date, model_version AS challenger,
           results.auc_test AS challenger_test_auc
    FROM model_bank
), replay AS (
    SELECT *, NULL::VARCHAR AS champion_before, NULL::DOUBLE AS champion_test_auc, true AS promoted,
           challenger AS champion_after
    FROM challengers WHERE turn = 1
    UNION ALL
    SELECT c.*, r.champion_after, t.auc, coalesce(c.challenger_test_auc >= t.auc + 0.02, false) AS wins,
           CASE WHEN wins THEN c.challenger ELSE r.champion_after END
    FROM replay r
    JOIN challengers c ON c.turn = r.turn + 1
    LEFT JOIN test_month_auc t ON t.run_date = c.run_date AND t.model_version = r.champion_after
)
SELECT * EXCLUDE (turn) FROM replay
