-- uses: sales
SELECT seq, m.nft_symbol, m.created_at,
    average_24h_price / 1e9 AS reported_average,
    count(price) AS sale_count,
    avg(price) AS stored_average,
    stored_average / reported_average AS ratio
FROM (SELECT DISTINCT * FROM nft_market) AS m
LEFT JOIN sales AS s ON s.nft_symbol = m.nft_symbol
    AND sold_at > m.created_at - INTERVAL 86400 SECONDS AND sold_at <= m.created_at
WHERE m.nft_symbol IS NOT NULL AND m.created_at IS NOT NULL AND average_24h_price > 0
GROUP BY seq, m.nft_symbol, m.created_at, average_24h_price
