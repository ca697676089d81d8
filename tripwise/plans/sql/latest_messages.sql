-- uses: feed_messages
SELECT * EXCLUDE (message_id, sent_at)
FROM feed_messages
WHERE COLUMNS(['fl_date', 'op_carrier', 'op_carrier_fl_num', 'origin']) IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY fl_date, op_carrier, op_carrier_fl_num, origin ORDER BY sent_at DESC, message_id DESC
)
