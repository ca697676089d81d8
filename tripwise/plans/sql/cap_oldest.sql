-- uses: prepare_flights
SELECT * FROM prepare_flights
QUALIFY row_number() OVER (ORDER BY fl_date, row_id) <= least(600000, count(*) OVER () // 3)
