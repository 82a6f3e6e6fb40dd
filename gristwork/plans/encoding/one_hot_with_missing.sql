WITH cells AS (
    SELECT * FROM (SELECT crash_id, COLUMNS(* EXCLUDE (crash_id, crash_date))::VARCHAR
                   FROM accidents WHERE crash_type IS NOT NULL)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (* EXCLUDE crash_id))
),
ranked AS (
    SELECT cells.*, ordinal_position, dense_rank() OVER (PARTITION BY column_name ORDER BY v NULLS LAST) AS place
    FROM cells JOIN information_schema.columns USING (column_name)
    WHERE table_name = 'accidents' AND data_type = 'VARCHAR'
),
flags AS (
    SELECT crash_id, dense_rank() OVER (ORDER BY ordinal_position, place) - 1 AS flag,
           column_name || '_' || coalesce(v, 'nan') AS flag_name
    FROM (FROM ranked QUALIFY place > 1 OR max(place) OVER (PARTITION BY column_name) <> 2)
)
SELECT crash_id, (SELECT count(DISTINCT flag) FROM flags) AS n_flags,
       coalesce(list(flag ORDER BY flag) FILTER (flag IS NOT NULL), []) AS hot_indices,
       coalesce(list(flag_name ORDER BY flag) FILTER (flag IS NOT NULL), []) AS hot_names
FROM accidents LEFT JOIN flags USING (crash_id) WHERE crash_type IS NOT NULL GROUP BY crash_id
