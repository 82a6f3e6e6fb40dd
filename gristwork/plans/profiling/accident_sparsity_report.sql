WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE crash_date)::VARCHAR FROM accidents)
    UNPIVOT (v FOR column_name IN (* EXCLUDE (crash_id, crash_type)))
),
sized AS (
    SELECT *, count(DISTINCT v) OVER (PARTITION BY column_name) AS n_distinct FROM cells
),
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.v AS value_a, b.v AS value_b,
           a.n_distinct * b.n_distinct AS possible_cells, unnest(['(all)', a.crash_type]) AS class_name
    FROM sized a JOIN sized b ON a.crash_id = b.crash_id AND a.column_name < b.column_name
)
SELECT column_a, column_b, class_name, sum(size)::BIGINT AS n, count(*) AS occupied_cells, max(size) AS largest_cell,
       possible_cells, count(*) / possible_cells AS occupied_share
FROM (SELECT *, count(*) AS size FROM pairs WHERE class_name IS NOT NULL GROUP BY ALL)
GROUP BY column_a, column_b, class_name, possible_cells
