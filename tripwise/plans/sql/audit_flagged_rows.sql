-- uses: judged_numbers
SELECT row_id, column_name, value AS flagged_value, is_impossible, is_outlier
FROM judged_numbers
WHERE is_impossible OR is_outlier
