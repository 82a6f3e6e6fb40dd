WITH
-- include plans/profiling/flight_numbers.sql
summary AS (
    SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS maximum
    FROM number_columns LEFT JOIN numbers USING (column_name)
    GROUP BY column_name HAVING count(DISTINCT x) <> 2
),
judged AS (
    SELECT summary.*, x, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM summary LEFT JOIN numbers USING (column_name)
)
SELECT * EXCLUDE (x, inside), min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS iqr_outliers, count(*) FILTER (abs(x - mean) > 2 * std) AS stdev_outliers
FROM judged GROUP BY ALL
