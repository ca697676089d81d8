-- uses: feature_vectors
WITH scoped AS (SELECT unnest([side, 'all']) AS scope, vector, delay_class FROM feature_vectors),
per_class AS (SELECT *, count(*) AS n FROM scoped GROUP BY ALL),
per_vector AS (SELECT scope, sum(n) AS size, max(n) AS top, count(*) AS n_classes FROM per_class GROUP BY scope, vector)
SELECT scope, sum(size)::BIGINT AS n_rows, count(*) AS n_vectors,
    count(*) FILTER (size > 1) AS n_repeated,
    count(*) FILTER (n_classes > 1) AS n_ambiguous,
    round_even(1e4 * n_ambiguous / greatest(n_repeated, 1), 0) / 100 AS ambiguous_percent,
    round_even(1e4 * sum(top) / n_rows, 0) / 1e4 AS accuracy_ceiling
FROM per_vector
GROUP BY scope
