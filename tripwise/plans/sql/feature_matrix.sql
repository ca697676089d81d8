-- uses: time_split, feature_cells
SELECT row_id, side, delay_class,
    max(value) FILTER (feature_no = 1) AS distance_z,
    max(value) FILTER (feature_no = 2) AS crs_elapsed_time_z,
    max(value) FILTER (feature_no = 3) AS month_z,
    max(value) FILTER (feature_no = 4) AS day_of_week_z,
    max(value) FILTER (feature_no = 5) AS dep_hour_z,
    max(value) FILTER (feature_no = 6) AS arr_hour_z,
    max(feature_no) FILTER (column_name = 'op_carrier') AS op_carrier_feature,
    max(feature_no) FILTER (column_name = 'origin') AS origin_feature,
    max(feature_no) FILTER (column_name = 'dest') AS dest_feature
FROM time_split JOIN feature_cells USING (row_id, side)
GROUP BY row_id, side, delay_class
