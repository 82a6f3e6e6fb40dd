WITH
-- include plans/traffic/smoothed_totals.sql
SELECT sensor_id, period_start, t, total, actual AS smoothed,
       coalesce((actual - mean) / nullif(deviation, 0), 0) AS scaled, split_name
FROM smoothed LEFT JOIN (
    SELECT sensor_id, avg(actual) AS mean, stddev_pop(actual) AS deviation
    FROM smoothed WHERE split_name = 'train' GROUP BY ALL
) USING (sensor_id)
