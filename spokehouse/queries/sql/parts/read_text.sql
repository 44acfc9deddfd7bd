nullif(left($1, $2), '')
