WITH
-- include plans/traffic/current_readings.sql
SELECT sensor_id, len(points) AS n, last_slot, points[-1] AS persistence,
       CASE WHEN len(points) >= 15 THEN list_avg(points[-15:]) END AS moving_mean,
       list_reduce(points::DOUBLE[], lambda level, y: 0.1 * y + 0.9 * level) AS smoothed_level
FROM (SELECT sensor_id, max(slot_start) AS last_slot, list(total ORDER BY slot_start) AS points FROM totals GROUP BY ALL)
