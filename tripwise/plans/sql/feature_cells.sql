-- The full feature matrix in long form, without the indicators that are 0.
-- uses: split_numbers, split_codes, learn_numeric_settings, indicator_features
SELECT row_id, side, column_name,
    list_position(['distance', 'crs_elapsed_time', 'month', 'day_of_week', 'dep_hour', 'arr_hour'], column_name)
        AS feature_no,
    (coalesce(value, fill_value) - mean_value) / std_value AS value
FROM split_numbers JOIN learn_numeric_settings USING (column_name)
UNION ALL
SELECT row_id, side, column_name, coalesce(own.feature_no, other.feature_no), 1
FROM split_codes
LEFT JOIN indicator_features AS own USING (column_name, category)
JOIN (SELECT column_name, feature_no FROM indicator_features WHERE category IS NULL) AS other USING (column_name)
