-- uses: dated_deliveries
SELECT fl_date, count(*) AS n_rows, count(arr_delay) AS n_with_outcome, count(DISTINCT file_id) AS n_files
FROM dated_deliveries
WHERE fl_date BETWEEN '2018-10-01' AND '2018-12-31'
GROUP BY fl_date
