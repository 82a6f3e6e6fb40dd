WITH cells AS (
    SELECT 'flights' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT (v FOR column_name IN (*))
),
-- include plans/profiling/level_counts.sql
