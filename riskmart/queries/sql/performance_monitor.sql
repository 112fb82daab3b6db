-- uses: graded_segments
SELECT * EXCLUDE (occupation, previous_auc) FROM graded_segments WHERE occupation IS NULL
