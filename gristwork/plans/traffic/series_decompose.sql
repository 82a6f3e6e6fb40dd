WITH
-- include plans/traffic/current_readings.sql
, trends AS (
    SELECT sensor_id, grain, period_start, total AS observed, t % CASE grain WHEN 'hour' THEN 24 ELSE 7 END AS phase,
           CASE WHEN grain = 'day' AND t BETWEEN 3 AND n - 4
                THEN avg(total) OVER (along ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
                WHEN grain = 'hour' AND t BETWEEN 12 AND n - 13
                THEN (sum(total) OVER (along ROWS BETWEEN 12 PRECEDING AND 11 FOLLOWING)
                      + sum(total) OVER (along ROWS BETWEEN 11 PRECEDING AND 12 FOLLOWING)) / 48 END AS trend
    FROM periods WHERE (grain = 'hour' AND n >= 48) OR (grain = 'day' AND n >= 14)
    WINDOW along AS (PARTITION BY sensor_id, grain ORDER BY t)
),
seasons AS (
    SELECT sensor_id, grain, phase,
           avg(observed - trend) - avg(avg(observed - trend)) OVER (PARTITION BY sensor_id, grain) AS seasonal
    FROM trends GROUP BY sensor_id, grain, phase
)
SELECT * EXCLUDE phase, observed - trend - seasonal AS residual FROM trends JOIN seasons USING (sensor_id, grain, phase)
