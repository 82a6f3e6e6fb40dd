WITH cells AS (
    SELECT 'flight_features' AS table_name, split_name, column_name, x FROM flight_features
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (record_id, split_name, cancelled)))
    UNION ALL
    SELECT 'crash_features', split_name, column_name, x FROM crash_features
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (* EXCLUDE (record_id, split_name, crash_type)))
),
variances AS (
    SELECT table_name, column_name, count(x) AS n, var_samp(x) AS sample_variance, var_pop(x) AS population_variance
    FROM cells WHERE split_name = 'train' GROUP BY ALL
)
SELECT table_name, column_name AS feature, n, sample_variance, population_variance,
       row_number() OVER (PARTITION BY table_name ORDER BY sample_variance NULLS FIRST, ordinal_position)
           AS variance_rank,
       coalesce(CASE table_name WHEN 'flight_features' THEN sample_variance >= 0.05
                                ELSE population_variance > 0.8 END, false) AS keep
FROM variances JOIN information_schema.columns USING (table_name, column_name)
