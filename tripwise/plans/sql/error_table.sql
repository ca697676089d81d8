-- uses: matched_calls, delay_classes
SELECT matched_calls.* EXCLUDE (run), actual.class_name AS actual_name, predicted.class_name AS predicted_name
FROM matched_calls
JOIN delay_classes AS actual ON actual.delay_class = actual_class
JOIN delay_classes AS predicted ON predicted.delay_class = predicted_class
WHERE run = 'first'
