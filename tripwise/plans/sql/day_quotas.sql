-- uses: prepare_flights
WITH days AS (SELECT fl_date, count(*) AS n, sum(count(*)) OVER () AS n_all FROM prepare_flights GROUP BY fl_date)
SELECT fl_date, n, round_even(least(600000, n_all // 3) * n / n_all, 0)::BIGINT AS quota FROM days
