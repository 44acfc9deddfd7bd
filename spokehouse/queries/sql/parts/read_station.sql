try_cast(regexp_extract($1, '^ *([+-]?\d+)(\.\d+)? *$', 1) AS BIGINT)
