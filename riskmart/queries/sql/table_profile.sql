-- uses: delivered_rows
WITH heaviest AS (
    SELECT source_table, customer_id AS top_customer, count(*) AS top_customer_rows
    FROM delivered_rows
    WHERE customer_id <> ''
    GROUP BY source_table, customer_id
    QUALIFY row_number() OVER (PARTITION BY source_table ORDER BY count(*) DESC, customer_id) = 1
)
SELECT source_table, count(cells) AS row_count,
       count(DISTINCT (cells, month_text)) FILTER (cells IS NOT NULL) AS distinct_rows,
       count(DISTINCT snapshot_date) AS month_count, min(snapshot_date) AS first_month,
       max(snapshot_date) AS last_month,
       count(DISTINCT nullif(customer_id, '')) AS customers,
       any_value(top_customer) AS top_customer, coalesce(any_value(top_customer_rows), 0) AS top_customer_rows
FROM unnest(['loan_daily', 'customer_attributes', 'customer_financials', 'clickstream']) AS sources(source_table)
LEFT JOIN delivered_rows USING (source_table)
LEFT JOIN heaviest USING (source_table)
GROUP BY source_table
