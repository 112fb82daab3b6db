-- uses: score_drift
SELECT * FROM score_drift
