WITH
-- include plans/encoding/flight_dictionaries.sql
SELECT * FROM dictionaries
