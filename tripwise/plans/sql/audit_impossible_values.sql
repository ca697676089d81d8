-- uses: judged_numbers
SELECT column_name, allowed_min, allowed_max, min(value) AS actual_min, max(value) AS actual_max,
    count(*) FILTER (is_impossible) AS impossible_values
FROM judged_numbers
GROUP BY ALL
