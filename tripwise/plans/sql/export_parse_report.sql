-- uses: delivery_headers, delivery_lines, dated_deliveries
SELECT file_id,
    count(fate) AS n_lines,
    count(*) FILTER (fate = 'refused') AS n_refused,
    count(*) FILTER (fate = 'empty') AS n_empty,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'loaded') AS n_loaded,
    count(*) FILTER (fate = 'loaded' AND len(cells) < len(delivery_lines.names)) AS n_short,
    count(*) FILTER (fate = 'loaded' AND fl_date IS NULL) AS n_bad_date,
    count(*) FILTER (fate = 'loaded' AND arr_delay IS NULL) AS n_no_outcome
FROM delivery_headers
LEFT JOIN delivery_lines USING (file_id)
LEFT JOIN dated_deliveries USING (file_id, line_no)
GROUP BY file_id
