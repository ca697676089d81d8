-- The latest valid call of both runs for each model and test flight.
-- uses: logged_runs, time_split
SELECT run, model, row_id, fl_date, op_carrier, origin, dest, month, dep_hour, delay_class AS actual_class,
    predicted_class, predicted_class = delay_class AS is_correct
FROM logged_runs JOIN time_split USING (row_id)
WHERE side = 'test' AND predicted_class IN (0, 1, 2)
QUALIFY row_number() OVER (PARTITION BY run, model, row_id ORDER BY scored_at DESC, predicted_class) = 1
