-- uses: listed_codes, learn_numeric_settings, indicator_features
WITH dated AS (
    SELECT DISTINCT * REPLACE (
        if(regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date > '0001', try(fl_date::DATE), NULL) AS fl_date
    )
    FROM upcoming_flights
),
scheduled AS (
    SELECT listing_id,
        if(isnan(distance), NULL, distance) AS distance,
        if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
        month(fl_date)::INT AS month,
        (isodow(fl_date) - 1)::INT AS day_of_week,
        (floor(crs_dep_time / 100)::INT % 24 + 24) % 24 AS dep_hour,
        (floor(crs_arr_time / 100)::INT % 24 + 24) % 24 AS arr_hour
    FROM dated
    WHERE fl_date IS NOT NULL
),
numbers AS (
    SELECT listing_id, map(list(column_name), list((coalesce(value, fill_value) - mean_value) / std_value)) AS z
    FROM scheduled
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (distance, crs_elapsed_time, month, day_of_week, dep_hour, arr_hour)
    )
    JOIN learn_numeric_settings USING (column_name)
    GROUP BY listing_id
),
indicators AS (
    SELECT listing_id, listed.column_name, min(feature_no) AS feature_no
    FROM listed_codes AS listed
    JOIN indicator_features AS known
        ON known.column_name = listed.column_name AND (known.category = listed.category OR known.category IS NULL)
    GROUP BY ALL
),
codes AS (SELECT listing_id, map(list(column_name), list(feature_no)) AS feature FROM indicators GROUP BY listing_id)
SELECT listing_id, z['distance'] AS distance_z, z['crs_elapsed_time'] AS crs_elapsed_time_z, z['month'] AS month_z,
    z['day_of_week'] AS day_of_week_z, z['dep_hour'] AS dep_hour_z, z['arr_hour'] AS arr_hour_z,
    feature['op_carrier'] AS op_carrier_feature, feature['origin'] AS origin_feature, feature['dest'] AS dest_feature
FROM numbers JOIN codes USING (listing_id)
