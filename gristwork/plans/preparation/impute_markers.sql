SELECT crash_id, crash_date,
       coalesce(COLUMNS('_device$|_condition$|^first_|^trafficway_|^alignment$|^road'), 'NA'),
       crash_type,
       coalesce(COLUMNS('^intersection_|^damage$|^prim_|^most_severe_'), 'NA'),
       coalesce(COLUMNS('^num_|^injuries_|^crash_(hour|day|month)'), -1)
FROM accidents
