-- uses: feature_cells
WITH bins AS (
    SELECT column_name, if(feature_no <= 6, least(greatest(floor(2 * value + 0.5), -6), 6), feature_no) AS bin,
        count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test
    FROM feature_cells
    GROUP BY column_name, bin
),
shares AS (
    SELECT column_name, n_train / sum(n_train) OVER same AS train, n_test / sum(n_test) OVER same AS test
    FROM bins
    WINDOW same AS (PARTITION BY column_name)
),
shifts AS (
    SELECT column_name,
        round_even(round(1e4 * sum(abs(test - train)) / 2, 7), 0) / 100 AS shifted_percent,
        round_even(round(1e4 * sum(if(train = 0, test, 0)), 7), 0) / 100 AS unfamiliar_percent
    FROM shares
    GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY shifted_percent DESC, column_name)::INT AS shift_rank FROM shifts
