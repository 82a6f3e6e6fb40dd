-- Each prediction once, if both its classes are known.
judged AS (
    SELECT DISTINCT prediction_id, model_name, split_name, actual, predicted
    FROM prediction_log WHERE actual IS NOT NULL AND predicted IS NOT NULL
),
