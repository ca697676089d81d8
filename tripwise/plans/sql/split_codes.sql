-- uses: time_split
SELECT row_id, side, column_name, category
FROM time_split UNPIVOT INCLUDE NULLS (category FOR column_name IN (op_carrier, origin, dest))
