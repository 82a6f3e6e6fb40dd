WITH weights AS (SELECT unnest(range(1, 10)) AS alpha_tenths),
-- include plans/traffic/smoothed_totals.sql
-- include plans/forecasting/smoothed_levels.sql
, errors AS (
    SELECT sensor_id, alpha_tenths, split_name, avg(pow(actual - predicted, 2)) AS mse, sqrt(mse) AS rmse,
           avg(abs(actual - predicted)) AS mae,
           avg(abs(actual - predicted) / greatest(abs(actual), pow(2, -52))) AS mape,
           CASE WHEN min(actual) < max(actual) THEN 1 - mse / var_pop(actual) ELSE (mae = 0)::DOUBLE END AS r2
    FROM predictions WHERE n >= 20 GROUP BY sensor_id, alpha_tenths, split_name
),
leaders AS (
    SELECT sensor_id, list_reduce(list([alpha_tenths, r2] ORDER BY alpha_tenths),
                                  lambda best, one: CASE WHEN one[2] - best[2] > 0.001 THEN one ELSE best END)[1] AS best
    FROM errors WHERE split_name = 'test' GROUP BY sensor_id
)
SELECT errors.*, alpha_tenths = best AS is_best FROM errors JOIN leaders USING (sensor_id)
