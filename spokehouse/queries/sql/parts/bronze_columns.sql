list_append(${trip_columns}, 'meta_filename')
