SELECT * FROM (SELECT nullif(COLUMNS(*), '') FROM weather_feed)
WHERE time_readable IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY time_readable
    ORDER BY ${read_time(metadata_file_last_modified)} DESC NULLS LAST,
        ${read_integer(metadata_file_row_number, INTEGER)} DESC NULLS LAST,
        ${weather_order} DESC) = 1
