SELECT nft_symbol,
    floor_price / 1e9 AS floor_price,
    listed_count,
    average_24h_price / 1e9 AS avg_24h_price,
    total_volume / 1e9 AS total_volume,
    created_at,
    seq
FROM nft_market
QUALIFY row_number() OVER (PARTITION BY nft_symbol ORDER BY created_at NULLS LAST, seq) = 1
