WITH
-- include plans/preparation/flight_bounds.sql
, treated AS (
    SELECT flight_id, cancelled, count(*) FILTER (x NOT BETWEEN low AND high) AS n_changed,
           map(list(column_name), list(CASE WHEN x < low THEN low WHEN x > high THEN high ELSE x END)) AS cell
    FROM bounded GROUP BY ALL
)
SELECT flight_id, cancelled, cell['crs_elapsed_time'] AS crs_elapsed_time, cell['flight_distance'] AS flight_distance,
       cell['marketing_airline_network'] AS marketing_airline_network,
       cell['code_share_partners'] AS code_share_partners, cell['operating_airline'] AS operating_airline, n_changed
FROM treated
