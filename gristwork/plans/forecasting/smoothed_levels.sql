-- Each point's prediction per smoothing weight in `weights`, by running the recursion over train.
, trains AS (
    SELECT sensor_id, list(actual ORDER BY t) AS points FROM smoothed WHERE split_name = 'train' GROUP BY ALL
),
predictions AS (
    SELECT smoothed.*, alpha_tenths,
           list_reduce(points[:greatest(t, 1)], lambda level, y: level + alpha_tenths / 10 * (y - level)) AS predicted
    FROM smoothed JOIN trains USING (sensor_id), weights
)
