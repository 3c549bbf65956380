-- As of 2024-01-31.
-- uses: sales
SELECT nft_symbol, count(*) AS total_72h_sales, avg(price) AS avg
FROM sales
WHERE sold_at >= TIMESTAMPTZ '2024-01-28 00:00:00+00'
GROUP BY ALL
