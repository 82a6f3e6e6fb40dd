WITH
-- include plans/profiling/flight_numbers.sql
summary AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - min(x) AS span, avg(x) AS mean, stddev_pop(x) AS sigma
    FROM measures GROUP BY ALL HAVING count(DISTINCT x) > 2
),
counts AS (
    SELECT column_name, least(floor(20 * (x - low) / span)::BIGINT, 19) AS bin_no, count(*) AS n_values
    FROM measures JOIN summary USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no, low + (bin_no + 0.5) * span / 20 AS centre,
       coalesce(n_values, 0) / (n * span / 20) AS observed, mean, sigma,
       exp(-pow((centre - mean) / sigma, 2) / 2) / (sigma * sqrt(2 * pi())) AS normal,
       exp(-(centre - low) / (mean - low)) / (mean - low) AS exponential
FROM (SELECT *, unnest(range(20)) AS bin_no FROM summary) LEFT JOIN counts USING (column_name, bin_no)
