-- The rank of every aircraft, airport and city market of the flights, in text order.
entries AS (
    SELECT 'tail' AS dictionary_name, tail_number AS entry FROM flights
    UNION SELECT 'airport', unnest([origin_airport_id, dest_airport_id])::VARCHAR FROM flights
    UNION SELECT 'city_market', unnest([origin_city_market_id, dest_city_market_id])::VARCHAR FROM flights
),
dictionaries AS (
    SELECT *, row_number() OVER (PARTITION BY dictionary_name ORDER BY entry) - 1 AS code
    FROM entries WHERE entry IS NOT NULL
)
