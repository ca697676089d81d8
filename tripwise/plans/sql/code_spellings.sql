-- uses: prepare_flights
SELECT column_name, category AS raw_value,
    upper(regexp_replace(category, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS clean_value,
    count(*) AS n_flights
FROM prepare_flights UNPIVOT INCLUDE NULLS (category FOR column_name IN (op_carrier, origin, dest))
GROUP BY ALL
