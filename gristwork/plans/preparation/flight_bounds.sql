-- One row per flight and checked variable, with the variable's bounds and median.
-- include plans/given_codes.sql
variables AS (
    SELECT flight_id, cancelled, crs_elapsed_time, flight_distance,
           code['marketing_airline_network/' || marketing_airline_network] AS marketing_airline_network,
           code['code_share_partners/' || code_share_partners] AS code_share_partners,
           code['operating_airline/' || operating_airline] AS operating_airline
    FROM flights, given
),
bounded AS (
    SELECT *, avg(x) OVER own - 2 * stddev_samp(x) OVER own AS low,
           avg(x) OVER own + 2 * stddev_samp(x) OVER own AS high, median(x) OVER own AS middle
    FROM variables UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (flight_id, cancelled)))
    WINDOW own AS (PARTITION BY column_name)
)
