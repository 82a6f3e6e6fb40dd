WITH
-- include plans/traffic/current_readings.sql
SELECT sensor_id, date_trunc('hour', slot_start) AS hour_start, count(*) AS n_slots, count(total) AS n_totals,
       coalesce(sum(COLUMNS('_count$|^total$')), 0)::BIGINT
FROM readings GROUP BY ALL
