CASE WHEN regexp_full_match($1, ' *[+-]?\d+ *') THEN try_cast(trim($1) AS $2) END
