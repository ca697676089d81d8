-- uses: audit_column_profile, audit_missing_values, audit_duplicates, audit_impossible_values
-- uses: audit_label_consistency, audit_outliers, audit_class_distribution
WITH checks (check_name, n) AS (
    SELECT 'types', count(*) FROM audit_column_profile WHERE unique_values = 0
    UNION ALL SELECT 'missing', count(*) FROM audit_missing_values WHERE missing_count > 0
    UNION ALL SELECT 'duplicates', n_duplicates FROM audit_duplicates
    UNION ALL SELECT 'impossible', sum(impossible_values) FROM audit_impossible_values
    UNION ALL SELECT 'labels', count(*) FROM audit_label_consistency WHERE inconsistent
    UNION ALL SELECT 'outliers', sum(n_outliers) FROM audit_outliers
    UNION ALL SELECT 'class_distribution', least(count(*), 1) FROM audit_class_distribution WHERE imbalanced
)
SELECT check_name, (SELECT n_rows FROM audit_duplicates) AS n_rows, coalesce(n, 0)::BIGINT AS n_findings,
    n_findings > 0 AND check_name NOT IN ('types', 'outliers') AS action_needed
FROM checks
