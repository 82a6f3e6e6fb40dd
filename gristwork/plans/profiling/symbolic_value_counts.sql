WITH cells AS (
    SELECT 'flights' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (flight_id, flight_date))::VARCHAR FROM flights) UNPIVOT (v FOR column_name IN (*))
    UNION ALL
    SELECT 'accidents', *
    FROM (SELECT COLUMNS(* EXCLUDE (crash_id, crash_date))::VARCHAR FROM accidents) UNPIVOT (v FOR column_name IN (*))
),
distinct_values AS (
    SELECT table_name, column_name, data_type IN ('VARCHAR', 'BOOLEAN') AS symbolic, v, count(*) AS n
    FROM cells JOIN information_schema.columns USING (table_name, column_name) GROUP BY ALL
),
counts AS (
    SELECT table_name, column_name,
           CASE WHEN symbolic THEN v ELSE floor(v::DOUBLE)::BIGINT::VARCHAR END AS value_text, sum(n)::BIGINT AS n
    FROM (FROM distinct_values QUALIFY symbolic OR count(*) OVER (PARTITION BY table_name, column_name) = 2)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY n DESC, value_text) AS value_rank FROM counts
