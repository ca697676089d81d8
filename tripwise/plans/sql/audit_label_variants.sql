-- uses: code_spellings
SELECT *, count(raw_value) OVER (PARTITION BY column_name, clean_value)::INT AS n_spellings
FROM code_spellings
QUALIFY n_spellings > 1
