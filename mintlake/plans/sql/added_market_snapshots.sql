-- uses: market_observations
SELECT nft_symbol, floor_price, listed_count, average_24h_price, total_volume,
    fetched_at AS created_at, seq
FROM market_observations SEMI JOIN nfts USING (nft_symbol)
WHERE reason IS NULL
