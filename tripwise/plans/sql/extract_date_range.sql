-- uses: dated_deliveries
SELECT * EXCLUDE (file_id, line_no) FROM dated_deliveries WHERE fl_date BETWEEN '2018-10-01' AND '2018-12-31'
