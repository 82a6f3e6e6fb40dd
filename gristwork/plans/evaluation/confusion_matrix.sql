WITH
-- include plans/evaluation/judged_predictions.sql
classes AS (
    SELECT DISTINCT model_name, unnest([actual, predicted]) AS class_no FROM judged
),
cells AS (
    SELECT model_name, split_name, a.class_no AS actual, p.class_no AS predicted
    FROM (SELECT DISTINCT model_name, split_name FROM judged)
    JOIN classes a USING (model_name) JOIN classes p USING (model_name)
)
SELECT cells.*, count(prediction_id) AS n
FROM cells LEFT JOIN judged USING (model_name, split_name, actual, predicted) GROUP BY ALL
