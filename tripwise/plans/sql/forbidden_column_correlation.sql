WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (
        row_id, fl_date, op_carrier, op_carrier_fl_num, origin, dest, cancellation_code, unnamed_27
    ))::DOUBLE
    FROM flights
),
pairs AS (
    SELECT *, isfinite(value) AND isfinite(arr_delay) AS is_pair
    FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (arr_delay))))
)
SELECT column_name, NOT (column_name = 'distance' OR starts_with(column_name, 'crs_')) AS is_forbidden,
    count(*) FILTER (is_pair) AS n_pairs, nullif(corr(value, arr_delay) FILTER (is_pair), 'NaN') AS correlation
FROM pairs
GROUP BY column_name
