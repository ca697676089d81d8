-- uses: time_split
SELECT delay_class, count(*) AS n_flights, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS class_weight
FROM time_split
WHERE side = 'train'
GROUP BY delay_class
