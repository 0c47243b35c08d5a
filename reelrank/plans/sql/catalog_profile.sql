SELECT column_name, count(value) AS n_filled, count(*) - count(value) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length
FROM movies UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY column_name
