-- uses: extract_date_range
WITH records AS (
    SELECT fl_date, arr_delay, count(*) AS n_copies
    FROM extract_date_range
    WHERE arr_delay IS NOT NULL
    GROUP BY fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time, crs_elapsed_time,
        distance, arr_delay
)
SELECT fl_date,
    if(row_number() OVER (ORDER BY fl_date) <= count(*) OVER () * 4 // 5, 'train', 'test') AS side,
    count(*) AS n_flights,
    count(*) FILTER (arr_delay < 15) AS n_on_time,
    count(*) FILTER (arr_delay BETWEEN 15 AND 60) AS n_minor,
    count(*) FILTER (arr_delay > 60) AS n_major,
    sum(n_copies - 1)::BIGINT AS n_duplicates
FROM records
GROUP BY fl_date
