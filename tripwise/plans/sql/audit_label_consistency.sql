-- uses: code_spellings
SELECT column_name, count(raw_value) AS n_raw, count(DISTINCT clean_value) AS n_cleaned,
    n_raw <> n_cleaned AS inconsistent
FROM code_spellings
GROUP BY column_name
