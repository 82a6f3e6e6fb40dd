-- Each sensor's 15-point moving average of half-hour sums, split 90/10.
-- include plans/traffic/current_readings.sql
, smoothed AS (
    SELECT sensor_id, period_start, t - 14 AS t, n - 14 AS n, total,
           sum(total) OVER (PARTITION BY sensor_id ORDER BY period_start ROWS 14 PRECEDING) / 15 AS actual,
           CASE WHEN t - 14 < 9 * (n - 14) // 10 THEN 'train' ELSE 'test' END AS split_name
    FROM periods WHERE grain = '30min' QUALIFY periods.t >= 14
)
