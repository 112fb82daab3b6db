-- uses: bronze_clickstream
SELECT try_cast(trunc(try_cast(regexp_extract(COLUMNS('^fe_'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE)) AS INT),
       customer_id, snapshot_date
FROM bronze_clickstream
