WITH
-- include plans/dated_rows.sql
-- include plans/given_codes.sql
split AS (
    SELECT *, row_number() OVER (ORDER BY moment NULLS LAST, crash_id) <= 7 * count(*) OVER () // 10 AS is_train
    FROM dated_accidents
),
angled AS (
    SELECT *, [CASE WHEN pair[2] = 0 THEN 0 * pair[1] ELSE 2 * pi() * pair[1] / pair[2] END FOR pair IN [
        [crash_hour, max(crash_hour) FILTER (is_train) OVER ()],
        [crash_day_of_week, max(crash_day_of_week) FILTER (is_train) OVER ()],
        [crash_month, max(crash_month) FILTER (is_train) OVER ()]]] AS angle
    FROM split
)
SELECT crash_id, CASE WHEN is_train THEN 'train' ELSE 'test' END AS split_name, epoch(moment)::BIGINT AS crash_date,
       code['weather_condition/' || upper(weather_condition)] AS weather_condition,
       code['lighting_condition/' || lighting_condition] AS lighting_condition,
       code['first_crash_type/' || upper(first_crash_type)] AS first_crash_type,
       code['trafficway_type/' || upper(trafficway_type)] AS trafficway_type,
       code['roadway_surface_cond/' || upper(roadway_surface_cond)] AS roadway_surface_cond,
       code['road_defect/' || upper(road_defect)] AS road_defect,
       code['intersection_related_i/' || intersection_related_i] AS intersection_related_i,
       code['damage/' || damage] AS damage,
       code['prim_contributory_cause/' || upper(prim_contributory_cause)] AS prim_contributory_cause,
       num_units::DOUBLE AS num_units,
       CASE WHEN alignment ILIKE '%CURVE%' THEN 0 WHEN alignment ILIKE '%STRAIGHT%' THEN 1 END::DOUBLE
           AS alignment_curvature,
       CASE WHEN alignment ILIKE '%LEVEL%' THEN 0 WHEN alignment ILIKE '%GRADE%' THEN 1
            WHEN alignment ILIKE '%HILLCREST%' THEN 2 END::DOUBLE AS alignment_grade,
       code['traffic_control_device/' || upper(traffic_control_device)] AS traffic_control_device_group,
       round(sin(angle[1]), 6) AS crash_hour_sin, round(cos(angle[1]), 6) AS crash_hour_cos,
       round(sin(angle[2]), 6) AS crash_day_of_week_sin, round(cos(angle[2]), 6) AS crash_day_of_week_cos,
       round(sin(angle[3]), 6) AS crash_month_sin, round(cos(angle[3]), 6) AS crash_month_cos,
       code['crash_type/' || crash_type] AS crash_type
FROM angled, given
