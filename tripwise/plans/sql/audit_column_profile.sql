-- uses: prepare_flights
WITH types AS (
    UNPIVOT (SELECT typeof(any_value(COLUMNS(* EXCLUDE (row_id)))) FROM prepare_flights)
    ON COLUMNS(*) INTO NAME column_name VALUE data_type
),
counts AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (row_id))) FROM prepare_flights)
    ON COLUMNS(*) INTO NAME column_name VALUE unique_values
)
SELECT column_name,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    unique_values
FROM types JOIN counts USING (column_name)
