WITH
-- include plans/traffic/current_readings.sql
SELECT sensor_id, period_start AS hour_start, total, segment_no,
       avg(total) OVER (PARTITION BY sensor_id, segment_no) AS segment_mean, avg(total) OVER whole AS series_mean,
       total - round(stddev_pop(total) OVER whole, 3) AS band_low,
       total + round(stddev_pop(total) OVER whole, 3) AS band_high
FROM periods JOIN range(10) AS segments(segment_no) ON t >= segment_no * n // 10 AND t < (segment_no + 1) * n // 10
WHERE grain = 'hour' WINDOW whole AS (PARTITION BY sensor_id)
