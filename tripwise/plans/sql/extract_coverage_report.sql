-- uses: load_flight_csv, extract_date_range
WITH counts AS (
    SELECT (SELECT count(*) FROM load_flight_csv) AS rows_read, count(*) AS rows_kept,
        min(fl_date) AS first_date, max(fl_date) AS last_date,
        count(DISTINCT fl_date)::INT AS n_days, count(DISTINCT month(fl_date)) AS n_months
    FROM extract_date_range
)
SELECT rows_read, rows_kept, round_even(1e4 * rows_kept / rows_read, 0) / 100 AS percent_kept,
    first_date, last_date, n_days, n_days * 4 // 5 AS n_train_days, n_days - n_train_days AS n_test_days,
    n_test_days < 14 AS short_test, n_months < 2 AS single_month
FROM counts
