WITH cells AS (
    SELECT * FROM (SELECT crash_id, crash_date, COLUMNS(* EXCLUDE (crash_id, crash_date))::VARCHAR FROM accidents)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (* EXCLUDE (crash_id, crash_date)))
),
counts AS (
    SELECT column_name, v, CASE WHEN data_type <> 'VARCHAR' THEN v::DOUBLE END AS x, count(*) AS n
    FROM cells JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'accidents' AND v IS NOT NULL GROUP BY ALL
),
fills AS (
    SELECT column_name, CASE WHEN count(x) IN (0, 2) THEN first(v ORDER BY n DESC, x, v)
                             ELSE (sum(x * n) / sum(n))::VARCHAR END AS fill
    FROM counts GROUP BY ALL
),
filled AS (
    SELECT crash_id, crash_date, column_name, coalesce(v, fill) AS v FROM cells LEFT JOIN fills USING (column_name)
)
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^num_|^injuries_|^crash_(hour|day|month)')),
       COLUMNS('^num_|^injuries_|^crash_(hour|day|month)')::DOUBLE
FROM filled PIVOT (first(v) FOR column_name IN (
    traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type, alignment,
    roadway_surface_cond, road_defect, crash_type, intersection_related_i, damage, prim_contributory_cause,
    most_severe_injury, num_units, injuries_total, injuries_fatal, injuries_incapacitating,
    injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication, crash_hour,
    crash_day_of_week, crash_month))
