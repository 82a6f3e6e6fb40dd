WITH
-- include plans/dated_rows.sql
cells AS (
    SELECT flight_id, column_name, v FROM flights UNPIVOT (v FOR column_name IN (
        marketing_airline_network, code_share_partners, operating_airline, tail_number, origin_state, dest_state,
        airline, origin, dest, iata_code_marketing_airline, iata_code_operating_airline, origin_city_name,
        origin_state_name, dest_city_name, dest_state_name))
),
flags AS (
    SELECT flight_id, dense_rank() OVER (ORDER BY column_name, v) - 1 AS flag FROM cells
),
blocks AS (
    SELECT flight_id, column_name, dense_rank() OVER (
        PARTITION BY column_name
        ORDER BY coalesce(TRY_CAST(regexp_extract(v, '^\s*(\d+)\s*(-|$)', 1) AS DOUBLE), 9999), v) - 1 AS place
    FROM flights UNPIVOT (v FOR column_name IN (dep_time_blk, arr_time_blk))
),
clocked AS (
    SELECT *, [CASE WHEN x >= 0 AND x < 2400 AND floor(x) % 100 < 60
                    THEN 2 * pi() * (floor(x / 100) * 60 + floor(x) % 100) / 1440 ELSE 0 END
               FOR x IN [crs_dep_time, dep_time, crs_arr_time, arr_time, wheels_off, wheels_on]] AS angle
    FROM dated_flights
)
SELECT f.flight_id, epoch(moment)::BIGINT AS flight_date, cancelled::BIGINT AS cancelled, diverted::BIGINT AS diverted,
       departure.place AS dep_time_blk, arrival.place AS arr_time_blk,
       round(sin(angle[1]), 6) AS crs_dep_time_sin, round(cos(angle[1]), 6) AS crs_dep_time_cos,
       round(sin(angle[2]), 6) AS dep_time_sin, round(cos(angle[2]), 6) AS dep_time_cos,
       round(sin(angle[3]), 6) AS crs_arr_time_sin, round(cos(angle[3]), 6) AS crs_arr_time_cos,
       round(sin(angle[4]), 6) AS arr_time_sin, round(cos(angle[4]), 6) AS arr_time_cos,
       round(sin(angle[5]), 6) AS wheels_off_sin, round(cos(angle[5]), 6) AS wheels_off_cos,
       round(sin(angle[6]), 6) AS wheels_on_sin, round(cos(angle[6]), 6) AS wheels_on_cos,
       coalesce((SELECT list(flag ORDER BY flag) FROM flags WHERE flight_id = f.flight_id), []) AS hot_indices,
       (SELECT count(DISTINCT flag) FROM flags) AS hot_width
FROM clocked f
LEFT JOIN blocks departure ON departure.flight_id = f.flight_id AND departure.column_name = 'dep_time_blk'
LEFT JOIN blocks arrival ON arrival.flight_id = f.flight_id AND arrival.column_name = 'arr_time_blk'
