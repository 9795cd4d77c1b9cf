-- Money text rounded to cents; null if it is unreadable.
CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
     THEN TRY_CAST(round(TRY_CAST($1 AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END
