-- The distinct market snapshots that have a symbol, a time and a floor price.
SELECT DISTINCT nft_symbol, created_at, seq, floor_price AS base_units, floor_price / 1e9 AS coins
FROM nft_market
WHERE nft_symbol IS NOT NULL AND created_at IS NOT NULL AND floor_price > 0
