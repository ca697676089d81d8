-- uses: prepare_flights
WITH records AS (SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM prepare_flights GROUP BY ALL)
SELECT *, if(dense_rank() OVER (ORDER BY fl_date) <= count(DISTINCT fl_date) OVER () * 4 // 5, 'train', 'test') AS side
FROM records
