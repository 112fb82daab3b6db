-- uses: gold_label_store
SELECT * FROM gold_label_store
