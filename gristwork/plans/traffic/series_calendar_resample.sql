WITH
-- include plans/traffic/current_readings.sql
SELECT sensor_id, grain, period_start, count(*) AS n, sum(total)::BIGINT AS total_sum, avg(total) AS total_mean
FROM period_readings GROUP BY ALL
