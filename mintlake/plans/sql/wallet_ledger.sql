-- uses: sales
WITH sides AS (
    SELECT buyer AS wallet, 'buy' AS side, * FROM sales
    UNION ALL
    SELECT seller, 'sell', * FROM sales
)
SELECT wallet,
    count(*) FILTER (side = 'buy') AS buys,
    count(*) FILTER (side = 'sell') AS sells,
    coalesce(sum(price) FILTER (side = 'buy'), 0) AS spent,
    coalesce(sum(price) FILTER (side = 'sell'), 0) AS received,
    received - spent AS net_flow,
    count(DISTINCT nft_symbol) AS collections,
    min(sold_at) AS first_at,
    max(sold_at) AS last_at
FROM sides
GROUP BY wallet
