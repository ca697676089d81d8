-- uses: delivery_fields, delivery_headers
SELECT file_id, line_no, names,
    [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN field END FOR field IN fields] AS cells,
    CASE
        WHEN NOT list_contains(names, 'FL_DATE') THEN 'refused'
        WHEN line_text = '' THEN 'empty'
        WHEN fields IS NULL OR len(fields) > len(names) THEN 'rejected'
        ELSE 'loaded'
    END AS fate
FROM delivery_fields JOIN delivery_headers USING (file_id)
WHERE line_no <> 1
