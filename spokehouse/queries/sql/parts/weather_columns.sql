['time_readable', 'city_name', 'country', 'city_id', 'city_findname', 'city_latitude',
 'city_longitude', 'city_location', 'weather_description', 'weather_main', 'temperature',
 'humidity', 'pressure', 'wind_speed', 'wind_deg', 'metadata_filename',
 'metadata_file_row_number', 'metadata_file_last_modified']
