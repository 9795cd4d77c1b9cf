-- Nulls, distinct values, blanks and longest text per column.
-- uses: source_columns, source_cells
SELECT c.table_name, c.column_name, count(v.column_name) AS row_count,
       count(v.column_name) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       CASE WHEN kind <> 'number'
            THEN count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x{85}]*')) END AS blank_count,
       CASE WHEN kind <> 'number' THEN CAST(max(length(cell)) AS INTEGER) END AS max_length
FROM source_columns c
LEFT JOIN source_cells v USING (table_name, column_name)
GROUP BY c.table_name, c.column_name, kind
