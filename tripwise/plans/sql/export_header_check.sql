-- uses: delivery_headers
SELECT file_id,
    len(names)::INT AS n_columns,
    list_contains(names, 'FL_DATE') AS has_date,
    list_contains(names, 'ARR_DELAY') AS has_delay,
    coalesce(array_to_string([
        name FOR name IN [
            'CRS_ARR_TIME', 'CRS_DEP_TIME', 'CRS_ELAPSED_TIME', 'DEST', 'DISTANCE', 'FL_DATE', 'OP_CARRIER', 'ORIGIN'
        ] IF NOT list_contains(names, name)
    ], ','), '') AS missing_schedule,
    -- The post-departure columns, in the order of the export.
    len(list_intersect(names, [
        'DEP_TIME', 'DEP_DELAY', 'TAXI_OUT', 'WHEELS_OFF', 'WHEELS_ON', 'TAXI_IN', 'ARR_TIME', 'CANCELLED',
        'CANCELLATION_CODE', 'DIVERTED', 'ACTUAL_ELAPSED_TIME', 'AIR_TIME', 'CARRIER_DELAY', 'WEATHER_DELAY',
        'NAS_DELAY', 'SECURITY_DELAY', 'LATE_AIRCRAFT_DELAY'
    ]))::INT AS n_forbidden,
    has_delay AND missing_schedule = '' AS usable
FROM delivery_headers
