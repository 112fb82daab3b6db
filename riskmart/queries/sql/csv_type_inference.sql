-- uses: bronze_loans, bronze_attributes, bronze_financials, bronze_clickstream
WITH cells AS (
    SELECT 'loan_daily' AS source_table, *
    FROM bronze_loans
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, received_on))))
    UNION ALL SELECT 'customer_attributes', *
    FROM bronze_attributes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, received_on))))
    UNION ALL SELECT 'customer_financials', *
    FROM bronze_financials
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, received_on))))
    UNION ALL SELECT 'clickstream', *
    FROM bronze_clickstream
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, received_on))))
), inferred AS (
    SELECT source_table, snapshot_date, column_name, count(cell) AS value_count,
           CASE count(cell)
               WHEN 0 THEN 'string'
               WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS INT)) THEN 'int'
               WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(cell, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN) *'))
                   THEN 'double'
               WHEN count(try_cast(regexp_extract(cell, '^\d{4}-\d{2}-\d{2}$') AS DATE)) THEN 'date'
               ELSE 'string'
           END AS inferred_type
    FROM cells
    GROUP BY source_table, snapshot_date, column_name
)
SELECT *, inferred_type <> lag(inferred_type, 1, inferred_type) OVER history AS type_changed
FROM inferred
WINDOW history AS (PARTITION BY source_table, column_name ORDER BY snapshot_date)
