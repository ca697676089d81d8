-- uses: prepare_flights, duplicate_rows_removed
SELECT op_carrier, date_trunc('month', fl_date)::DATE AS month_start,
    count(*) AS n_rows,
    count(*) FILTER (
        op_carrier IS NULL OR origin IS NULL OR dest IS NULL OR crs_dep_time IS NULL OR crs_arr_time IS NULL
        OR crs_elapsed_time IS NULL OR distance IS NULL
    ) AS n_incomplete,
    count(*) FILTER (distance < 1 OR crs_elapsed_time < 1) AS n_impossible,
    count(kept_row_id) AS n_duplicates
FROM prepare_flights LEFT JOIN duplicate_rows_removed USING (row_id, fl_date)
GROUP BY op_carrier, month_start
