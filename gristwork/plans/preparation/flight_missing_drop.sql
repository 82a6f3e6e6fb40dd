WITH filled AS (
    SELECT * EXCLUDE (arr_time, arr_delay_minutes, arr_delay, arr_del15, arrival_delay_groups, air_time,
                      actual_elapsed_time, wheels_on, taxi_in)
             REPLACE (coalesce(dep_time, 0) AS dep_time, coalesce(dep_delay_minutes, 0) AS dep_delay_minutes,
                      coalesce(dep_delay, 0) AS dep_delay, coalesce(dep_del15, 0) AS dep_del15,
                      coalesce(departure_delay_groups, 0) AS departure_delay_groups, coalesce(taxi_out, 0) AS taxi_out,
                      coalesce(wheels_off, 0) AS wheels_off, coalesce(tail_number, '0') AS tail_number)
    FROM flights
),
cells AS (
    SELECT *, 10 * count(v) OVER own < 7 * count(*) OVER own AS sparse
    FROM (SELECT flight_id, COLUMNS(* EXCLUDE flight_id)::VARCHAR FROM filled)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (* EXCLUDE flight_id))
    WINDOW own AS (PARTITION BY column_name)
)
SELECT flight_id, dep_time, dep_delay_minutes, dep_delay, dep_del15, departure_delay_groups, taxi_out, wheels_off,
       tail_number, n_values,
       (SELECT coalesce(list_sort(list(DISTINCT column_name)), []) FROM cells WHERE sparse) AS dropped_variables
FROM filled JOIN (SELECT flight_id, count(v) AS n_values FROM cells WHERE NOT sparse GROUP BY ALL) USING (flight_id)
WHERE n_values >= 47
