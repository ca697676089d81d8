-- uses: feed_messages
SELECT * EXCLUDE (sent_at),
    CASE WHEN arr_delay > 60 THEN 2 WHEN arr_delay >= 15 THEN 1 ELSE 0 END AS delay_class,
    month(fl_date)::INT AS month,
    (isodow(fl_date) - 1)::INT AS day_of_week,
    (floor(crs_dep_time / 100)::INT % 24 + 24) % 24 AS dep_hour,
    (floor(crs_arr_time / 100)::INT % 24 + 24) % 24 AS arr_hour
FROM feed_messages
WHERE fl_date IS NOT NULL AND arr_delay IS NOT NULL
