WITH
-- include plans/evaluation/judged_predictions.sql
counts AS (
    SELECT model_name, split_name,
           count(*) FILTER (actual = 1 AND predicted = 1) AS tp, count(*) FILTER (actual <> 1 AND predicted = 1) AS fp,
           count(*) FILTER (actual = 1 AND predicted <> 1) AS fn, count(*) FILTER (actual <> 1 AND predicted <> 1) AS tn
    FROM judged GROUP BY ALL
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fn, 1) AS recall,
       tp / greatest(tp + fp, 1) AS "precision", 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM counts
