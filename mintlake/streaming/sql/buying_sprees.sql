-- Runs of three or more purchases that are at most 600 seconds apart.
-- uses: sales
WITH paused AS (
    SELECT *,
        blocktime - lag(blocktime) OVER (PARTITION BY buyer, nft_symbol ORDER BY blocktime) AS pause
    FROM sales
    WHERE blocktime IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 600) OVER (PARTITION BY buyer, nft_symbol ORDER BY blocktime)
            AS spree
    FROM paused
)
SELECT buyer, nft_symbol, min(sold_at) AS started_at, max(sold_at) AS ended_at,
    count(*) AS sale_count, coalesce(sum(price), 0) AS spent
FROM numbered
GROUP BY buyer, nft_symbol, spree
HAVING sale_count >= 3
