-- uses: delivered_rows
SELECT source_table, snapshot_date, count(*) AS row_count,
       sum(len(list_filter(cells, lambda cell: cell <> '')))::BIGINT AS filled_cells,
       coalesce(sum(length(array_to_string(cells, ''))), 0)::BIGINT AS text_length
FROM delivered_rows
GROUP BY source_table, snapshot_date
