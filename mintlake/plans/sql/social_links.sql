-- The links of both networks.
SELECT 'discord' AS network, discord_id AS account_id, nft_symbol FROM discord_nfts
UNION ALL
SELECT 'twitter', twitter_id, nft_symbol FROM twitter_nfts
