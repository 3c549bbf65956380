FROM twitter_nfts UNION ALL SELECT twitter_id, nft_symbol FROM twitter WHERE nft_symbol IS NOT NULL
