WITH
-- include plans/evaluation/judged_predictions.sql
classes AS (
    SELECT DISTINCT model_name, split_name, unnest([actual, predicted]) AS class_no FROM judged
),
scores AS (
    SELECT model_name, split_name, class_no, count(*) FILTER (actual = class_no) AS support,
           coalesce(avg((actual = class_no)::INT) FILTER (predicted = class_no), 0) AS "precision",
           coalesce(avg((predicted = class_no)::INT) FILTER (actual = class_no), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((actual = predicted)::INT) AS accuracy
    FROM classes JOIN judged USING (model_name, split_name) GROUP BY model_name, split_name, class_no
)
SELECT *, sum(support * "precision") OVER whole / sum(support) OVER whole AS weighted_precision,
       sum(support * recall) OVER whole / sum(support) OVER whole AS weighted_recall,
       sum(support * f1) OVER whole / sum(support) OVER whole AS weighted_f1
FROM scores WINDOW whole AS (PARTITION BY model_name, split_name)
