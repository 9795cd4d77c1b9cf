-- The exact sum of amounts; 0 if all are null.
CAST(coalesce(sum($1), 0) AS DECIMAL(28, 2))
