-- uses: time_split, feature_cells, indicator_features
WITH names AS (
    SELECT DISTINCT feature_no, column_name AS feature_name FROM feature_cells WHERE feature_no <= 6
    UNION ALL SELECT feature_no, column_name || '_' || coalesce(category, 'OTHER') FROM indicator_features
),
sizes AS (SELECT side, count(*) AS n FROM time_split GROUP BY side)
SELECT feature_no, feature_name,
    coalesce(round_even(1e6 * sum(value) FILTER (side = 'train') / max(n) FILTER (side = 'train'), 0) / 1e6, 0)
        AS train_mean,
    coalesce(round_even(1e6 * sum(value) FILTER (side = 'test') / max(n) FILTER (side = 'test'), 0) / 1e6, 0)
        AS test_mean,
    count(row_id) - count(nullif(value, 'NaN')) AS n_missing
FROM names LEFT JOIN feature_cells USING (feature_no) LEFT JOIN sizes USING (side)
GROUP BY feature_no, feature_name
