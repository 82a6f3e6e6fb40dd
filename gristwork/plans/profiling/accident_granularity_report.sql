WITH cells AS (
    SELECT 'accidents' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM accidents) UNPIVOT (v FOR column_name IN (*))
),
-- include plans/profiling/level_counts.sql
