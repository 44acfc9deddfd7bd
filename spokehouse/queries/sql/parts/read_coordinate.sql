CASE WHEN regexp_full_match($1, ' *[+-]?\d+(\.\d+)? *') THEN try_cast(trim($1) AS DECIMAL(9, 6)) END
