WITH
-- include plans/given_codes.sql
cells AS (
    SELECT request_id, sent_at, label, unnest(range(8)) AS feature, coalesce(unnest([
        crs_dep_time, crs_arr_time, crs_elapsed_time, flight_distance, flight_month, day_of_week,
        code['operating_airline/' || operating_airline], code['origin_state/' || origin_state]]), -1) AS x
    FROM (SELECT * RENAME (cancelled AS label) FROM flights WHERE cancelled IS NOT NULL
          UNION ALL BY NAME SELECT DISTINCT * FROM flight_requests), given
),
model AS (
    SELECT label, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + 1e-9 * (
        SELECT max(variance) FROM (SELECT var_pop(x) AS variance FROM cells WHERE label IS NOT NULL GROUP BY feature)
    ) AS variance
    FROM cells WHERE label IS NOT NULL GROUP BY label, feature
),
scores AS (
    SELECT request_id, sent_at, model.label,
           ln(any_value(n)) - sum(ln(variance) + pow(x - mean, 2) / variance) / 2 AS score
    FROM cells JOIN model USING (feature) WHERE request_id IS NOT NULL GROUP BY ALL
),
weights AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY request_id)) AS weight FROM scores
)
SELECT request_id, sent_at, sum(weight * label::INT) / sum(weight) AS probability, probability > 0.5 AS predicted
FROM weights GROUP BY request_id, sent_at
