-- uses: delivery_fields
SELECT file_id, coalesce(any_value(fields) FILTER (line_no = 1 AND line_text <> ''), []) AS names
FROM delivery_fields
GROUP BY file_id
