-- Each row's features as one value, and whether a train row has the same.
-- uses: feature_matrix
SELECT *, bool_or(side = 'train') OVER (PARTITION BY vector) AS in_train
FROM (SELECT row_id, side, delay_class, [*COLUMNS('_z$|_feature$')] AS vector FROM feature_matrix)
