-- Every value of the nine exports, and whether it reads as its column's kind.
-- uses: source_columns, source_cells
SELECT table_name, column_name, row_ref, kind, cell,
       CASE kind WHEN 'time' THEN read_time(cell) IS NOT NULL
                 WHEN 'whole' THEN read_whole(cell) IS NOT NULL
                 WHEN 'money' THEN read_money(cell) IS NOT NULL
                 ELSE cell IS NOT NULL END AS is_readable
FROM source_cells JOIN source_columns USING (table_name, column_name)
