-- uses: prepare_flights, time_split
SELECT count(DISTINCT fl_date)::INT AS n_days_total,
    count(DISTINCT fl_date) FILTER (side = 'train')::INT AS n_days_train,
    count(DISTINCT fl_date) FILTER (side = 'test')::INT AS n_days_test,
    max(fl_date) FILTER (side = 'train') AS cutoff_date,
    min(fl_date) FILTER (side = 'test') AS first_test_date,
    count(*) FILTER (side = 'train') AS n_rows_train,
    count(*) FILTER (side = 'test') AS n_rows_test,
    (SELECT count(*) FROM prepare_flights) - count(*) AS n_duplicates_removed,
    n_days_train + n_days_test - n_days_total AS n_shared_days,
    cutoff_date < first_test_date AS in_order
FROM time_split
