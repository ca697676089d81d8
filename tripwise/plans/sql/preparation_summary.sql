-- uses: prepare_flights
SELECT (SELECT count(*) FROM flights) AS rows_in_file,
    (SELECT count(*) FROM flights WHERE arr_delay IS NULL OR isnan(arr_delay)) AS dropped_no_outcome,
    (SELECT count(*) FROM flights WHERE NOT isnan(arr_delay)) - count(*) AS dropped_bad_date,
    count(*) AS rows_prepared,
    min(fl_date) AS first_date,
    max(fl_date) AS last_date,
    count(DISTINCT fl_date)::INT AS n_days,
    17 AS columns_removed,
    16 AS columns_remaining
FROM prepare_flights
