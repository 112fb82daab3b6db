-- uses: bronze_attributes
SELECT customer_id, customer_name,
       CASE WHEN years BETWEEN 18 AND 100 THEN years END AS age,
       ssn,
       CASE WHEN trim(occupation, '_') = '' THEN 'Unknown' ELSE occupation END AS occupation,
       snapshot_date
FROM (SELECT *, try_cast(regexp_extract(age, '[0-9]+') AS INT) AS years FROM bronze_attributes)
