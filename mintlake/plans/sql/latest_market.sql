-- uses: newest_market
SELECT nft_symbol,
    floor_price / 1e9 AS floor_price,
    listed_count,
    average_24h_price / 1e9 AS avg_24h_price,
    total_volume / 1e9 AS total_volume,
    created_at,
    seq
FROM newest_market
