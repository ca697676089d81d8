-- The numbered indicators. A null category stands for OTHER.
-- uses: learn_vocabulary
SELECT column_name, category,
    6 + row_number() OVER (
        ORDER BY list_position(['op_carrier', 'origin', 'dest'], column_name), category_rank NULLS LAST
    )::INT AS feature_no
FROM (
    SELECT column_name, category, category_rank FROM learn_vocabulary
    UNION ALL SELECT unnest(['op_carrier', 'origin', 'dest']), NULL, NULL
)
