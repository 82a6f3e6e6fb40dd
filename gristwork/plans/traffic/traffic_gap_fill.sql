WITH latest AS (
    SELECT sensor_id, slot_start, total
    FROM traffic_counts
    QUALIFY row_number() OVER (PARTITION BY sensor_id, slot_start ORDER BY reading_id DESC) = 1
),
sums AS (
    SELECT sensor_id, time_bucket(INTERVAL 15 MINUTE, slot_start) AS period_start, sum(total)::BIGINT AS total
    FROM latest
    WHERE total IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT sensor_id, unnest(generate_series(min(period_start), max(period_start), INTERVAL 15 MINUTE)) AS period_start
    FROM sums
    GROUP BY sensor_id
),
runs AS (
    SELECT *, count(total) OVER (PARTITION BY sensor_id ORDER BY period_start) AS run_no
    FROM calendar LEFT JOIN sums USING (sensor_id, period_start)
)
SELECT sensor_id, period_start, total, total IS NULL AS is_gap,
    CASE WHEN total IS NULL THEN count(*) OVER run - 1 ELSE 0 END AS gap_length, max(total) OVER run AS filled
FROM runs
WINDOW run AS (PARTITION BY sensor_id, run_no)
