WITH
-- include plans/traffic/current_readings.sql
, centred AS (
    SELECT sensor_id, t, total - avg(total) OVER whole AS x, n * var_pop(total) OVER whole AS squares
    FROM periods WHERE grain = 'hour' WINDOW whole AS (PARTITION BY sensor_id)
)
SELECT a.sensor_id, a.t - b.t AS lag_no, count(*) AS n_pairs, nullif(corr(a.x, b.x), 'NaN') AS pearson,
       sum(a.x * b.x) / nullif(any_value(a.squares), 0) AS acf
FROM centred a JOIN centred b ON a.sensor_id = b.sensor_id AND b.t BETWEEN a.t - 24 AND a.t - 1 GROUP BY ALL
