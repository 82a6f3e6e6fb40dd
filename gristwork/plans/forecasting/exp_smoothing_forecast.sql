WITH weights AS (SELECT 1 AS alpha_tenths),
-- include plans/traffic/smoothed_totals.sql
-- include plans/forecasting/smoothed_levels.sql
SELECT sensor_id, period_start, split_name, actual, predicted FROM predictions WHERE n >= 3
