WITH unencoded AS (
    SELECT flight_id AS id, coalesce(cancelled, false)::BIGINT AS flag, * FROM flights
),
-- include plans/encoding/encoded_flights.sql
SELECT id AS flight_id, * EXCLUDE id FROM encoded
