CASE WHEN regexp_full_match($1, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,7})?Z? *')
      AND trim($1) NOT LIKE '0000%'
     THEN try_cast(left(trim($1), 19) AS TIMESTAMP)
          + to_milliseconds((rpad(regexp_extract($1, '\.(\d+)', 1), 7, '0')::BIGINT + 5000) // 10000)
END
