WITH unencoded AS (
    SELECT DISTINCT request_id AS id, *, coalesce(regexp_full_match(
        lower(strip_accents(cancelled)), '\s*(true|verdadeiro|sim|yes|y|[+-]?\d*[1-9]\d*)\s*'), false)::BIGINT AS flag
    FROM flight_requests
),
-- include plans/encoding/encoded_flights.sql
SELECT id AS request_id, * EXCLUDE id FROM encoded
