WITH
-- include plans/traffic/current_readings.sql
, windows AS (
    SELECT sensor_id, size, t,
           sum(total) OVER (PARTITION BY sensor_id, size ORDER BY t ROWS size - 1 PRECEDING) AS total
    FROM periods, unnest([3, 5, 10, 15]) AS sizes(size) WHERE grain = '30min' QUALIFY t >= size - 1
),
variants AS (
    SELECT sensor_id, 'aggregate' AS stage, grain AS variant,
           list_position(['30min', 'hour', 'day', 'week'], grain) AS place, t, total::DOUBLE AS y
    FROM periods WHERE grain <> 'month'
    UNION ALL
    SELECT sensor_id, 'smooth', size::VARCHAR, size, t, total / size FROM windows
    UNION ALL
    SELECT sensor_id, 'difference', d::VARCHAR, d, t,
           [total, total - lag(total) OVER along, total - 2 * lag(total) OVER along + lag(total, 2) OVER along][d + 1] / 15
    FROM windows, range(3) AS orders(d) WHERE size = 15 WINDOW along AS (PARTITION BY sensor_id, d ORDER BY t)
),
points AS (
    SELECT *, lag(y) OVER (own ORDER BY t) AS previous,
           row_number() OVER (own ORDER BY t) > 9 * count(*) OVER own // 10 AS is_test
    FROM variants WHERE y IS NOT NULL
    WINDOW own AS (PARTITION BY sensor_id, stage, variant) QUALIFY count(*) OVER own >= 3
),
forecasts AS (
    SELECT points.*, unnest(['persistence', 'linear']) AS model, y - unnest([previous, intercept + slope * t]) AS miss
    FROM points JOIN (
        SELECT sensor_id, stage, variant, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
        FROM points WHERE NOT is_test GROUP BY ALL
    ) USING (sensor_id, stage, variant)
    WHERE is_test
),
scores AS (
    SELECT sensor_id, stage, variant, model, place, count(*) AS n_test, sqrt(avg(miss * miss)) AS rmse,
           avg(abs(miss)) AS mae,
           CASE WHEN min(y) < max(y) THEN 1 - avg(miss * miss) / var_pop(y)
                WHEN count(*) > 1 THEN (max(abs(miss)) = 0)::DOUBLE END AS r2
    FROM forecasts GROUP BY ALL
)
SELECT * EXCLUDE place,
       r2 IS NOT NULL AND row_number() OVER (PARTITION BY sensor_id, stage ORDER BY r2 DESC, place, model DESC) = 1
           AS is_best
FROM scores
