WITH cells AS (
    SELECT 'flights' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE flight_id)::VARCHAR FROM flights) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'accidents', *
    FROM (SELECT COLUMNS(* EXCLUDE crash_id)::VARCHAR FROM accidents) UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
    UNION ALL
    SELECT 'traffic_counts', *
    FROM (SELECT COLUMNS(* EXCLUDE reading_id)::VARCHAR FROM traffic_counts)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))
),
summary AS (
    SELECT table_name, column_name, count(*) AS n_rows, count(DISTINCT v) AS n_distinct,
           count(*) FILTER (v IS NULL OR regexp_full_match(upper(v), '\s*UNKNOWN\s*')) AS n_missing,
           bool_and(v IS NULL OR regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS all_numbers,
           bool_and(v IS NULL OR try_strptime(v, ['%d-%m-%Y', '%d/%m/%Y', '%m/%d/%Y %I:%M:%S %p']) IS NOT NULL)
               AS all_dates
    FROM cells GROUP BY ALL
),
typed AS (
    SELECT summary.*, ordinal_position, data_type, data_type IN ('BIGINT', 'DOUBLE') AS is_number
    FROM summary JOIN information_schema.columns USING (table_name, column_name)
)
SELECT table_name, column_name, n_rows, count(*) OVER whole AS n_variables, n_distinct, n_missing,
       CASE WHEN n_distinct = 2 THEN 'binary'
            WHEN is_number OR data_type = 'BOOLEAN' OR (data_type = 'VARCHAR' AND all_numbers) THEN 'numeric'
            WHEN data_type = 'TIMESTAMP' OR all_dates THEN 'date'
            ELSE 'symbolic' END AS kind,
       CASE WHEN NOT is_number THEN 'categorical' WHEN n_distinct = 2 THEN 'binary' ELSE 'numeric' END AS storage_kind,
       ordinal_position = coalesce(
           min(ordinal_position) FILTER ((is_number OR data_type = 'VARCHAR') AND n_distinct BETWEEN 2 AND 20)
               OVER whole,
           max(ordinal_position) OVER whole) AS suggested_target
FROM typed
WINDOW whole AS (PARTITION BY table_name)
