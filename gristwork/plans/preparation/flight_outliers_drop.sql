WITH
-- include plans/preparation/flight_bounds.sql
SELECT * FROM variables WHERE flight_id NOT IN (SELECT flight_id FROM bounded WHERE x NOT BETWEEN low AND high)
