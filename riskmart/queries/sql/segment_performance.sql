-- uses: graded_segments
SELECT * EXCLUDE (previous_auc) FROM graded_segments WHERE occupation IS NOT NULL
