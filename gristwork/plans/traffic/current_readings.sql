-- The current reading of each slot, those that have a total, and their sums per period of every grain.
readings AS (
    SELECT * FROM traffic_counts
    QUALIFY row_number() OVER (PARTITION BY sensor_id, slot_start ORDER BY reading_id DESC) = 1
),
totals AS (
    SELECT sensor_id, slot_start, total FROM readings WHERE total IS NOT NULL
),
period_readings AS (
    SELECT sensor_id, total, unnest(['30min', 'hour', 'day', 'week', 'month']) AS grain,
           unnest([time_bucket(INTERVAL 30 MINUTE, slot_start), date_trunc('hour', slot_start),
                   date_trunc('day', slot_start), date_trunc('week', slot_start), date_trunc('month', slot_start)])
               AS period_start
    FROM totals
),
periods AS (
    SELECT sensor_id, grain, period_start, sum(total)::BIGINT AS total,
           row_number() OVER (PARTITION BY sensor_id, grain ORDER BY period_start) - 1 AS t,
           count(*) OVER (PARTITION BY sensor_id, grain) AS n
    FROM period_readings GROUP BY sensor_id, grain, period_start
)
