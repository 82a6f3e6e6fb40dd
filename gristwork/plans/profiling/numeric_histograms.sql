WITH
-- include plans/profiling/flight_numbers.sql
summary AS (
    SELECT column_name, count(*) AS n, min(x) AS low, max(x) - min(x) AS span,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM measures GROUP BY ALL
),
sized AS (
    SELECT *, CASE WHEN span = 0 THEN 1 ELSE ceil(greatest(
        log2(n) + 1, least(span * cbrt(n) / (2 * nullif(iqr, 0)), 2 * sqrt(n))))::BIGINT END AS n_bins
    FROM summary
),
counts AS (
    SELECT column_name, least(floor(n_bins * (x - low) / nullif(span, 0))::BIGINT, n_bins - 1) AS bin_no,
           count(*) AS n_values
    FROM measures JOIN sized USING (column_name) GROUP BY ALL
)
SELECT column_name, bin_no, n_bins, low + bin_no * span / n_bins AS bin_low,
       low + (bin_no + 1) * span / n_bins AS bin_high, coalesce(n_values, 0) AS n_values
FROM (SELECT *, unnest(range(n_bins)) AS bin_no FROM sized) LEFT JOIN counts USING (column_name, bin_no)
