WITH classes AS (
    SELECT 'flights' AS table_name, cancelled::VARCHAR AS class_name, count(*) AS n FROM flights GROUP BY ALL
    UNION ALL
    SELECT 'accidents', crash_type, count(*) FROM accidents GROUP BY ALL
)
SELECT *, n / sum(n) OVER whole AS share,
       row_number() OVER (whole ORDER BY n, class_name) = 1 AS is_minority,
       row_number() OVER (whole ORDER BY n DESC, class_name) = 1 AS is_majority,
       round_even(100 * min(n) OVER whole / max(n) OVER whole, 0) / 100 AS ratio
FROM classes WHERE class_name IS NOT NULL
WINDOW whole AS (PARTITION BY table_name)
