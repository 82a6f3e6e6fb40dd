WITH shares AS (
    SELECT feature, category, count(*) AS n,
           count(*) FILTER (crash_type = 'INJURY OR TOW') / count(*) AS share_injury,
           count(*) FILTER (crash_type = 'NO INJURY') / count(*) AS share_no_injury
    FROM accidents UNPIVOT (category FOR feature IN (
        traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type, alignment,
        roadway_surface_cond, road_defect, intersection_related_i, damage, prim_contributory_cause, most_severe_injury))
    WHERE crash_type IN ('NO INJURY', 'INJURY OR TOW')
    GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS category_rank, row_number() OVER ranking <= 15 AS in_top_15
FROM shares WINDOW ranking AS (PARTITION BY feature ORDER BY share_no_injury, category)
