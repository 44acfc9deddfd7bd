coalesce(
    (SELECT if(upper(trim(increment_unit, ' ')) = 'DAY',
               last_extracted_date::TIMESTAMP, last_extracted_timestamp)
     FROM meta_control_watermark WHERE entity_name = $1),
    TIMESTAMP '1900-01-01')
