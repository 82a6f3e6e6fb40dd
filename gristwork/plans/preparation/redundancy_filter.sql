WITH
-- include plans/preparation/flight_train_cells.sql
pairs AS (
    SELECT a.feature, b.feature AS other, b.place < a.place AS is_earlier,
           nullif(abs(corr(a.x, b.x)), 'NaN') AS strength
    FROM cells a JOIN cells b ON a.record_id = b.record_id AND a.feature <> b.feature GROUP BY ALL
),
counted AS (
    SELECT *, count(*) FILTER (strength >= 0.9) OVER (PARTITION BY other) AS others_partners FROM pairs
)
SELECT feature, count(*) FILTER (strength >= 0.9) AS n_partners,
       count(*) FILTER (strength >= 0.9 AND others_partners > 1) > 0 AS drop_by_partners,
       max(strength) FILTER (is_earlier) AS max_earlier, coalesce(max_earlier > 0.9, false) AS drop_by_order
FROM counted GROUP BY feature
