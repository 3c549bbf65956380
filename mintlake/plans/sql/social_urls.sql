-- The URLs of both networks in one column.
SELECT 'discord' AS network, nft_id, nft_symbol, discord AS url FROM nfts WHERE discord IS NOT NULL
UNION ALL
SELECT 'twitter', nft_id, nft_symbol, twitter FROM nfts WHERE twitter IS NOT NULL
