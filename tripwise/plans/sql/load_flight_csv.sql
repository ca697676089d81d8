-- uses: delivery_lines
WITH picked AS (
    SELECT file_id, line_no,
        cells[list_position(names, 'FL_DATE')] AS fl_date,
        cells[list_position(names, 'OP_CARRIER')] AS op_carrier,
        cells[list_position(names, 'OP_CARRIER_FL_NUM')] AS op_carrier_fl_num,
        cells[list_position(names, 'ORIGIN')] AS origin,
        cells[list_position(names, 'DEST')] AS dest,
        cells[list_position(names, 'CRS_DEP_TIME')] AS crs_dep_time,
        cells[list_position(names, 'DEP_TIME')] AS dep_time,
        cells[list_position(names, 'DEP_DELAY')] AS dep_delay,
        cells[list_position(names, 'TAXI_OUT')] AS taxi_out,
        cells[list_position(names, 'WHEELS_OFF')] AS wheels_off,
        cells[list_position(names, 'WHEELS_ON')] AS wheels_on,
        cells[list_position(names, 'TAXI_IN')] AS taxi_in,
        cells[list_position(names, 'CRS_ARR_TIME')] AS crs_arr_time,
        cells[list_position(names, 'ARR_TIME')] AS arr_time,
        cells[list_position(names, 'ARR_DELAY')] AS arr_delay,
        cells[list_position(names, 'CANCELLED')] AS cancelled,
        cells[list_position(names, 'CANCELLATION_CODE')] AS cancellation_code,
        cells[list_position(names, 'DIVERTED')] AS diverted,
        cells[list_position(names, 'CRS_ELAPSED_TIME')] AS crs_elapsed_time,
        cells[list_position(names, 'ACTUAL_ELAPSED_TIME')] AS actual_elapsed_time,
        cells[list_position(names, 'AIR_TIME')] AS air_time,
        cells[list_position(names, 'DISTANCE')] AS distance,
        cells[list_position(names, 'CARRIER_DELAY')] AS carrier_delay,
        cells[list_position(names, 'WEATHER_DELAY')] AS weather_delay,
        cells[list_position(names, 'NAS_DELAY')] AS nas_delay,
        cells[list_position(names, 'SECURITY_DELAY')] AS security_delay,
        cells[list_position(names, 'LATE_AIRCRAFT_DELAY')] AS late_aircraft_delay
    FROM delivery_lines
    WHERE fate = 'loaded'
),
decimals AS (
    SELECT file_id, line_no,
        try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (file_id, line_no)), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'
        ) AS DOUBLE)
    FROM picked
),
reals AS (
    SELECT file_id, line_no, nullif(nullif(COLUMNS(* EXCLUDE (file_id, line_no)), 'inf'), '-inf') FROM decimals
),
wholes AS (
    SELECT file_id, line_no, try_cast(regexp_extract(COLUMNS(* EXCLUDE (file_id, line_no)), '^[+-]?[0-9]+$') AS BIGINT)
    FROM picked
)
SELECT reals.* REPLACE (
    picked.fl_date AS fl_date,
    picked.op_carrier AS op_carrier,
    picked.origin AS origin,
    picked.dest AS dest,
    picked.cancellation_code AS cancellation_code,
    wholes.op_carrier_fl_num AS op_carrier_fl_num,
    try_cast(wholes.crs_dep_time AS INT) AS crs_dep_time,
    try_cast(wholes.crs_arr_time AS INT) AS crs_arr_time
)
FROM reals JOIN picked USING (file_id, line_no) JOIN wholes USING (file_id, line_no)
