WITH
-- include plans/traffic/smoothed_totals.sql
SELECT sensor_id, window_size, period_start, split_name,
       list(actual) OVER (along ROWS BETWEEN window_size PRECEDING AND 1 PRECEDING) AS inputs, actual AS next_value,
       list(actual) OVER (along ROWS window_size - 1 PRECEDING) AS next_inputs
FROM smoothed, unnest([4, 15]::BIGINT[]) AS sizes(window_size)
WINDOW along AS (PARTITION BY sensor_id, split_name, window_size ORDER BY t)
QUALIFY row_number() OVER along > window_size
