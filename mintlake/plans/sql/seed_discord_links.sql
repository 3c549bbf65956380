FROM discord_nfts UNION ALL SELECT discord_id, nft_symbol FROM discord
