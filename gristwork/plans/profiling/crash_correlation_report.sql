WITH cells AS (
    SELECT * FROM (SELECT record_id, COLUMNS(* EXCLUDE (record_id, split_name))::DOUBLE FROM crash_features)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE record_id))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
       nullif(abs(corr(a.x, b.x)), 'NaN') AS abs_corr
FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.column_name < b.column_name
GROUP BY ALL
