WITH
-- include plans/traffic/current_readings.sql
SELECT sensor_id, period_start AS hour_start, total,
       lag(total, 25) OVER along AS lag_25, lag(total, 50) OVER along AS lag_50,
       CASE WHEN t >= 2 THEN avg(total) OVER (along ROWS 2 PRECEDING) END AS smooth_3,
       CASE WHEN t >= 4 THEN avg(total) OVER (along ROWS 4 PRECEDING) END AS smooth_5,
       CASE WHEN t >= 9 THEN avg(total) OVER (along ROWS 9 PRECEDING) END AS smooth_10,
       CASE WHEN t >= 14 THEN avg(total) OVER (along ROWS 14 PRECEDING) END AS smooth_15,
       total - lag(total) OVER along AS diff_1,
       total - 2 * lag(total) OVER along + lag(total, 2) OVER along AS diff_2
FROM periods WHERE grain = 'hour' WINDOW along AS (PARTITION BY sensor_id ORDER BY t)
