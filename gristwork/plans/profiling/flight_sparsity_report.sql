WITH
-- include plans/profiling/flight_numbers.sql
bins AS (
    SELECT flight_id, class, column_name,
           least(coalesce(floor(20 * (x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0)), 0), 19) AS bin
    FROM measures WINDOW own AS (PARTITION BY column_name)
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
           unnest(['all', CASE a.class WHEN true THEN 'cancelled' WHEN false THEN 'flown' END]) AS class_name
    FROM bins a JOIN bins b ON a.flight_id = b.flight_id AND a.column_name < b.column_name
)
SELECT column_a, column_b, class_name, sum(size)::BIGINT AS n, count(*) AS occupied_cells, max(size) AS largest_cell,
       count(*) / 400 AS occupied_share
FROM (SELECT *, count(*) AS size FROM pairs WHERE class_name IS NOT NULL GROUP BY ALL) GROUP BY ALL
