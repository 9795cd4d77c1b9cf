-- The values that are present but unreadable.
-- uses: checked_cells
SELECT table_name, column_name, row_ref, kind AS expected, cell AS raw_value
FROM checked_cells
WHERE cell IS NOT NULL AND NOT is_readable
