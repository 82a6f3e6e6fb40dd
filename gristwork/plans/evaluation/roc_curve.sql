WITH scored AS (
    SELECT DISTINCT prediction_id, model_name, actual = 1 AS positive, score
    FROM prediction_log WHERE split_name = 'test' AND actual IS NOT NULL AND score IS NOT NULL
),
points AS (
    SELECT DISTINCT model_name, dense_rank() OVER downwards AS point_no, score AS threshold,
           count(*) FILTER (positive) OVER downwards AS tp, count(*) FILTER (NOT positive) OVER downwards AS fp
    FROM scored WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
),
rates AS (
    SELECT *, tp / max(tp) OVER whole AS tpr, fp / max(fp) OVER whole AS fpr
    FROM points WINDOW whole AS (PARTITION BY model_name) QUALIFY max(tp) OVER whole > 0 AND max(fp) OVER whole > 0
),
slices AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS area
    FROM rates WINDOW along AS (PARTITION BY model_name ORDER BY point_no)
)
SELECT * EXCLUDE area, sum(area) OVER (PARTITION BY model_name) AS auc FROM slices
