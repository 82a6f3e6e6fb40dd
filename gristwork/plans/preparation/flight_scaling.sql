WITH
-- include plans/profiling/flight_numbers.sql
ranged AS (
    SELECT *, min(x) OVER own AS low, max(x) OVER own AS high, least(min(x) OVER (), 0) AS shift
    FROM measures WINDOW own AS (PARTITION BY column_name)
),
scaled AS (
    SELECT flight_id, column_name, unnest(['minmax', 'maxabs']) AS method,
           coalesce(unnest([(x - low) / nullif(high - low, 0), (x - shift) / nullif(high - shift, 0)]), 0) AS x
    FROM ranged
),
wide AS (
    SELECT * FROM scaled PIVOT (first(x) FOR column_name IN (
        crs_elapsed_time, flight_distance, dep_time, wheels_off, wheels_on, arr_time, taxi_out, taxi_in, air_time,
        actual_elapsed_time, dep_delay, dep_delay_minutes, dep_del15, departure_delay_groups, arr_delay,
        arr_delay_minutes, arr_del15, arrival_delay_groups))
)
SELECT * EXCLUDE cancelled, cancelled
FROM (SELECT flight_id, unnest(['minmax', 'maxabs']) AS method, cancelled FROM flights)
LEFT JOIN wide USING (flight_id, method)
