WITH
-- include plans/profiling/flight_numbers.sql
complete AS (
    SELECT * FROM numbers QUALIFY count(*) OVER (PARTITION BY flight_id) = (SELECT count(*) FROM number_columns)
),
found AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           nullif(abs(corr(a.x, b.x)), 'NaN') AS abs_corr
    FROM complete a JOIN complete b ON a.flight_id = b.flight_id AND a.column_name < b.column_name
    GROUP BY ALL
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b
    FROM number_columns a JOIN number_columns b ON a.column_name < b.column_name
)
SELECT column_a, column_b, coalesce(n, 0) AS n, abs_corr FROM pairs LEFT JOIN found USING (column_a, column_b)
