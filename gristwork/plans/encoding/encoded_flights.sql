-- The features of `unencoded`, which has an id, a 0/1 flag and the flight columns.
-- include plans/given_codes.sql
-- include plans/encoding/flight_dictionaries.sql
, learned AS (
    SELECT map(list(dictionary_name || '/' || entry), list(code)) AS place FROM dictionaries
),
encoded AS (
    SELECT id, flag AS cancelled, crs_dep_time, crs_arr_time, distance_group,
           coalesce(place['tail/' || tail_number], -1) AS tail_number,
           coalesce(place['airport/' || origin_airport_id], -1) AS origin_airport_id,
           coalesce(place['airport/' || dest_airport_id], -1) AS dest_airport_id,
           coalesce(place['city_market/' || origin_city_market_id], -1) AS origin_city_market_id,
           coalesce(place['city_market/' || dest_city_market_id], -1) AS dest_city_market_id,
           CASE WHEN regexp_full_match(flight_date, '\d\d[-/]\d\d[-/]\d{4}')
                THEN epoch(try_strptime(replace(flight_date, '/', '-'), '%d-%m-%Y')) / 86400 END AS flight_date,
           crs_elapsed_time, flight_distance,
           code['marketing_airline_network/' || marketing_airline_network] AS marketing_airline_network,
           code['code_share_partners/' || code_share_partners] AS code_share_partners,
           code['operating_airline/' || operating_airline] AS operating_airline,
           code['origin_state/' || origin_state] AS origin_state,
           code['dest_state/' || dest_state] AS dest_state,
           sin(2 * pi() * (flight_quarter - 1) / 4) AS flight_quarter_sin,
           cos(2 * pi() * (flight_quarter - 1) / 4) AS flight_quarter_cos,
           sin(2 * pi() * (flight_month - 1) / 12) AS flight_month_sin,
           cos(2 * pi() * (flight_month - 1) / 12) AS flight_month_cos,
           sin(2 * pi() * (day_of_week - 1) / 7) AS day_of_week_sin,
           cos(2 * pi() * (day_of_week - 1) / 7) AS day_of_week_cos,
           sin(2 * pi() * (day_of_month - 1) / 31) AS day_of_month_sin,
           cos(2 * pi() * (day_of_month - 1) / 31) AS day_of_month_cos,
           sin(2 * pi() * code['dep_time_blk/' || dep_time_blk] / 19) AS dep_time_blk_sin,
           cos(2 * pi() * code['dep_time_blk/' || dep_time_blk] / 19) AS dep_time_blk_cos,
           sin(2 * pi() * code['arr_time_blk/' || arr_time_blk] / 19) AS arr_time_blk_sin,
           cos(2 * pi() * code['arr_time_blk/' || arr_time_blk] / 19) AS arr_time_blk_cos
    FROM unencoded, given, learned
)
