WITH
-- include plans/traffic/current_readings.sql
, coded AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY slot_start) - 1 AS t,
           list_position(['low', 'normal', 'high', 'heavy'], traffic_situation) - 1 AS severity,
           2 * pi() / 7 * (list_position(
               ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'], day_name) - 1) AS angle
    FROM readings
)
SELECT sensor_id, block_size, t // block_size AS block_no, count(*) AS n, min(slot_start) AS first_slot,
       max(slot_start) AS last_slot, coalesce(sum(COLUMNS('_count$|^total$')), 0)::BIGINT, avg(severity) AS situation,
       avg(sin(angle)) AS day_sin, avg(cos(angle)) AS day_cos
FROM coded, unnest([4, 96, 672]::BIGINT[]) AS sizes(block_size) GROUP BY ALL
