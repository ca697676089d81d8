-- uses: split_codes, learn_vocabulary
WITH suspect AS (
    SELECT column_name, category,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT AS suspect_rank
    FROM split_codes
    WHERE category IS NOT NULL
    GROUP BY column_name, category
    QUALIFY suspect_rank <= if(column_name = 'op_carrier', 15, 30)
)
SELECT column_name, category, suspect_rank, category_rank AS train_rank,
    bool_and(suspect_rank IS NOT NULL AND category_rank IS NOT NULL) OVER (PARTITION BY column_name) AS column_matches
FROM suspect FULL JOIN learn_vocabulary USING (column_name, category)
