-- The accounts of both networks with their owners.
SELECT 'discord' AS network, discord_id AS account_id, nft_symbol FROM discord
UNION ALL
SELECT 'twitter', twitter_id, nft_symbol FROM twitter
