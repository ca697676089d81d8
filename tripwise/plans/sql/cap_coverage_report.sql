-- uses: day_quotas, cap_oldest
WITH kept AS (
    SELECT 'stratified_by_day' AS method, fl_date, n, quota FROM day_quotas
    UNION ALL
    SELECT 'oldest', fl_date, n, count(row_id) FROM day_quotas LEFT JOIN cap_oldest USING (fl_date) GROUP BY ALL
)
SELECT method, sum(n)::BIGINT AS rows_before, sum(quota)::BIGINT AS rows_after,
    count(*)::INT AS days_before, count(*) FILTER (quota > 0)::INT AS days_after, days_before - days_after AS days_lost,
    min(fl_date) FILTER (quota > 0) AS first_date, max(fl_date) FILTER (quota > 0) AS last_date
FROM kept
GROUP BY method
