-- uses: time_split
SELECT row_id, side, column_name, value::DOUBLE AS value
FROM time_split
UNPIVOT INCLUDE NULLS (value FOR column_name IN (distance, crs_elapsed_time, month, day_of_week, dep_hour, arr_hour))
