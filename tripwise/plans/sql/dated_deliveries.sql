-- uses: load_flight_csv
SELECT * REPLACE (
    if(regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date > '0001', try(fl_date::DATE), NULL) AS fl_date
)
FROM load_flight_csv
