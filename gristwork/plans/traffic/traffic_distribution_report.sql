WITH
-- include plans/traffic/current_readings.sql
, sums AS (
    SELECT sensor_id, block_size, sum(total)::DOUBLE AS x
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY slot_start) - 1 AS t FROM totals),
         unnest([1, 4, 96, 672]::BIGINT[]) AS sizes(block_size)
    GROUP BY sensor_id, block_size, t // block_size
),
binned AS (
    SELECT *, least(coalesce(floor(20 * (x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0)), 10), 19)
               AS bin
    FROM sums WINDOW own AS (PARTITION BY sensor_id, block_size)
),
summary AS (
    SELECT sensor_id, block_size, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS maximum, histogram(bin::BIGINT) AS counts
    FROM binned GROUP BY ALL
)
SELECT * EXCLUDE counts, [coalesce(counts[bin], 0)::BIGINT FOR bin IN range(20)] AS histogram FROM summary
