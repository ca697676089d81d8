SELECT DISTINCT listing_id, published_at, column_name, category
FROM upcoming_flights UNPIVOT INCLUDE NULLS (category FOR column_name IN (op_carrier, origin, dest))
