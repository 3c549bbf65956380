-- Sliding periods of 72 hours that start at every UTC midnight.
-- uses: sales
SELECT nft_symbol,
    first_day::TIMESTAMP AT TIME ZONE 'UTC' AS period_start,
    (first_day + 3)::TIMESTAMP AT TIME ZONE 'UTC' AS period_end,
    count(*) AS sale_count,
    coalesce(sum(price), 0) AS volume,
    avg(price) AS avg_price
FROM (SELECT *, day - unnest([0, 1, 2]) AS first_day FROM sales WHERE day IS NOT NULL)
GROUP BY ALL
