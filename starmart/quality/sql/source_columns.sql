-- The columns of the nine exports, with the kind of value that each holds.
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type <> 'VARCHAR' THEN 'number'
            WHEN regexp_matches(column_name, '(_timestamp|_date|_at)$') THEN 'time'
            WHEN regexp_matches(column_name, '(_prefix|_g|_cm|_installments)$') THEN 'whole'
            WHEN column_name = 'payment_value' THEN 'money'
            ELSE 'text' END AS kind
FROM information_schema.columns
WHERE (starts_with(table_name, 'raw_') OR table_name = 'category_translation')
  AND column_name <> 'file_row'
