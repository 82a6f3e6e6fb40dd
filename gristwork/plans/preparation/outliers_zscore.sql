WITH cells AS (
    SELECT * FROM crash_features
    UNPIVOT INCLUDE NULLS (x FOR feature IN (* EXCLUDE (record_id, split_name, crash_type)))
),
moments AS (
    SELECT feature, avg(x) AS mean, stddev_pop(x) AS deviation
    FROM cells WHERE split_name = 'train' GROUP BY ALL HAVING count(DISTINCT x) > 2
)
SELECT record_id, split_name, max(abs(x - mean) / deviation) AS max_abs_z,
       split_name = 'test' OR coalesce(round(max_abs_z, 11) < 3, true) AS kept
FROM cells LEFT JOIN moments USING (feature) GROUP BY record_id, split_name
