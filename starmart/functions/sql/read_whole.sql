-- Whole text as an integer; null if it is unreadable or has a fraction.
CASE WHEN regexp_full_match($1, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND TRY_CAST($1 AS DECIMAL(38, 18)) % 1 = 0
     THEN TRY_CAST(TRY_CAST($1 AS DECIMAL(38, 18)) AS BIGINT) END
