-- uses: prepare_flights, latest_messages
WITH exported AS (
    SELECT fl_date, op_carrier, op_carrier_fl_num, origin, dest, crs_dep_time, crs_arr_time, arr_delay,
        crs_elapsed_time, distance
    FROM prepare_flights
    WHERE COLUMNS(['op_carrier', 'op_carrier_fl_num', 'origin']) IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin)
),
merged AS (
    SELECT *, 'kept' AS change_kind
    FROM exported ANTI JOIN latest_messages USING (fl_date, op_carrier, op_carrier_fl_num, origin)
    UNION ALL
    SELECT *, 'updated' FROM latest_messages SEMI JOIN exported USING (fl_date, op_carrier, op_carrier_fl_num, origin)
    UNION ALL
    SELECT *, 'inserted' FROM latest_messages ANTI JOIN exported USING (fl_date, op_carrier, op_carrier_fl_num, origin)
)
SELECT * EXCLUDE (change_kind),
    CASE WHEN arr_delay > 60 THEN 2 WHEN arr_delay >= 15 THEN 1 ELSE 0 END AS delay_class, change_kind
FROM merged
WHERE arr_delay IS NOT NULL
