WITH
-- include plans/dated_rows.sql
parts AS (
    SELECT table_name, year(moment) AS "year", quarter(moment) AS "quarter", month(moment) AS "month",
           day(moment) AS "day"
    FROM (SELECT 'flights' AS table_name, moment FROM dated_flights
          UNION ALL SELECT 'accidents', moment FROM dated_accidents)
)
SELECT table_name, level_name, level_value, count(*) AS n
FROM parts UNPIVOT (level_value FOR level_name IN (* EXCLUDE table_name)) GROUP BY ALL
