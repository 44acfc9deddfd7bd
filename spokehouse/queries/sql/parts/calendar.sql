-- One row per day, from first_day to last_day of a one-row table.
SELECT strftime(d, '%Y%m%d') AS dim_date_id, d::DATE AS date, month(d)::INTEGER AS month,
    year(d)::INTEGER AS year, monthname(d) AS month_name, quarter(d)::INTEGER AS quarter
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM $1)
