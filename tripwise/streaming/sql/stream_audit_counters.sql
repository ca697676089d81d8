-- uses: feed_messages
WITH delivered AS (SELECT message_id, count(*) AS n FROM flight_feed GROUP BY message_id)
SELECT sent_at::DATE AS sent_date, hour(sent_at)::INT AS sent_hour,
    sum(n)::BIGINT AS n_deliveries,
    count(*) AS n_messages,
    count(*) - count(fl_date) AS n_bad_date,
    count(*) - count(arr_delay) AS n_no_outcome,
    count(*) - count(distance) AS n_missing_distance,
    count(*) FILTER (distance < 1 OR crs_elapsed_time < 1) AS n_impossible
FROM feed_messages JOIN delivered USING (message_id)
GROUP BY sent_date, sent_hour
