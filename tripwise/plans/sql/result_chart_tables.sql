-- uses: model_comparison, confusion_matrices
WITH cells AS (
    SELECT model, row_percent, ['on_time', 'minor', 'major'] AS names,
        names[actual_class + 1] AS actual, names[predicted_class + 1] AS predicted
    FROM confusion_matrices
),
points (chart, model, series, chart_value) AS (
    SELECT 'comparison', model, unnest(['accuracy', 'macro_f1']), unnest([accuracy, macro_f1]) FROM model_comparison
    UNION ALL SELECT 'recall', model, actual, row_percent / 100 FROM cells WHERE actual = predicted
    UNION ALL SELECT 'confusion', model, actual || '>' || predicted, row_percent FROM cells
)
SELECT points.*, dense_rank() OVER (ORDER BY model_rank DESC)::INT AS model_order
FROM points JOIN model_comparison USING (model)
