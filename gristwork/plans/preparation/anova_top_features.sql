WITH
-- include plans/preparation/flight_train_cells.sql
classes AS (
    SELECT feature, place, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance,
           sum(sum(x)) OVER (PARTITION BY feature) / sum(count(*)) OVER (PARTITION BY feature) AS overall
    FROM cells GROUP BY feature, place, cancelled
),
scores AS (
    SELECT feature, place,
           sum(n * pow(mean - overall, 2)) / nullif(count(*) - 1, 0)
               / (nullif(sum(n * variance), 0) / nullif(sum(n) - count(*), 0)) AS f_value
    FROM classes GROUP BY ALL
)
SELECT feature, f_value, row_number() OVER ranking AS f_rank, row_number() OVER ranking <= 14 AS keep
FROM scores WINDOW ranking AS (ORDER BY f_value DESC NULLS LAST, place)
