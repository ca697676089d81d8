-- uses: model_comparison, baseline_majority
WITH majority AS (
    SELECT count(*) AS n, count(*) FILTER (actual_class = predicted_class) AS hits,
        count(DISTINCT actual_class) + (hits = 0)::INT AS n_classes
    FROM baseline_majority
),
candidates AS (
    SELECT model, accuracy, macro_f1 FROM model_comparison WHERE model <> 'baseline_majority'
    UNION ALL
    SELECT 'baseline_majority', round_even(1e4 * hits / n, 0) / 1e4,
        round_even(2e4 * hits / ((hits + n) * n_classes), 0) / 1e4
    FROM majority
)
SELECT first(model ORDER BY macro_f1 DESC, model) AS best_model,
    max(macro_f1) AS best_macro_f1,
    first(model ORDER BY macro_f1 DESC, model) FILTER (model LIKE 'baseline%') AS best_baseline,
    max(macro_f1) FILTER (model LIKE 'baseline%') AS baseline_macro_f1,
    round(best_macro_f1 - baseline_macro_f1, 4) AS gain,
    gain < 0.05 AS small_gain,
    max(accuracy) FILTER (model = 'baseline_majority') AS majority_accuracy,
    max(accuracy) FILTER (model NOT LIKE 'baseline%') AS best_real_accuracy,
    (majority_accuracy > best_real_accuracy) IS TRUE AS accuracy_trap
FROM candidates
