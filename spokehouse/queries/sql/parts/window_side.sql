CASE WHEN $1 IS NULL THEN 'unreadable'
     WHEN $1 < TIMESTAMP '2019-03-25 12:00:00.250' THEN 'before'
     WHEN $1 > TIMESTAMP '2019-04-24 12:00:00' THEN 'after'
     ELSE 'inside' END
