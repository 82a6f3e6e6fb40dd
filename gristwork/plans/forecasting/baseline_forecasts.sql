WITH
-- include plans/traffic/smoothed_totals.sql
SELECT sensor_id, period_start, t, split_name, actual,
       lag(actual) OVER (PARTITION BY sensor_id ORDER BY t) AS persistence, intercept + slope * t AS linear_trend
FROM smoothed JOIN (
    SELECT sensor_id, regr_slope(actual, t) AS slope, regr_intercept(actual, t) AS intercept
    FROM smoothed WHERE split_name = 'train' AND n >= 3 GROUP BY ALL
) USING (sensor_id)
