SELECT 'discord_stats' AS table_name, 'discord_id' AS column_name, 'not_null' AS rule,
    count(*) AS violations
FROM discord_stats WHERE discord_id IS NULL
UNION ALL SELECT 'discord_nfts', 'discord_id', 'not_null', count(*)
FROM discord_nfts WHERE discord_id IS NULL
UNION ALL SELECT 'twitter_stats', 'twitter_id', 'not_null', count(*)
FROM twitter_stats WHERE twitter_id IS NULL
UNION ALL SELECT 'twitter_nfts', 'twitter_id', 'not_null', count(*)
FROM twitter_nfts WHERE twitter_id IS NULL
UNION ALL SELECT 'twitter_nfts', 'nft_symbol', 'not_null', count(*)
FROM twitter_nfts WHERE nft_symbol IS NULL
UNION ALL SELECT 'nft_activity', 'nft_symbol', 'not_null', count(*)
FROM nft_activity WHERE nft_symbol IS NULL
UNION ALL SELECT 'nft_activity', 'signature', 'not_null', count(*)
FROM nft_activity WHERE signature IS NULL
UNION ALL SELECT 'nfts', 'nft_symbol', 'unique', count(*)
FROM nfts AS a SEMI JOIN nfts AS b ON a.nft_symbol = b.nft_symbol AND a.nft_id != b.nft_id
UNION ALL SELECT 'discord', 'nft_symbol', 'unique', count(*)
FROM discord AS a
SEMI JOIN discord AS b ON a.nft_symbol = b.nft_symbol AND a.discord_id != b.discord_id
UNION ALL SELECT 'twitter', 'nft_symbol', 'unique', count(*)
FROM twitter AS a
SEMI JOIN twitter AS b ON a.nft_symbol = b.nft_symbol AND a.twitter_id != b.twitter_id
UNION ALL SELECT 'twitter', 'remote_id', 'unique', count(*)
FROM twitter AS a
SEMI JOIN twitter AS b ON a.remote_id = b.remote_id AND a.twitter_id != b.twitter_id
UNION ALL SELECT 'nft_activity', 'signature', 'unique', count(*)
FROM nft_activity AS a
SEMI JOIN nft_activity AS b
    ON a.signature = b.signature AND a.type = b.type AND a.activity_id != b.activity_id
UNION ALL SELECT 'discord_stats', 'discord_id', 'reference', count(discord_id)
FROM discord_stats ANTI JOIN discord USING (discord_id)
UNION ALL SELECT 'discord_nfts', 'discord_id', 'reference', count(discord_id)
FROM discord_nfts ANTI JOIN discord USING (discord_id)
UNION ALL SELECT 'twitter_stats', 'twitter_id', 'reference', count(twitter_id)
FROM twitter_stats ANTI JOIN twitter USING (twitter_id)
UNION ALL SELECT 'twitter_nfts', 'twitter_id', 'reference', count(twitter_id)
FROM twitter_nfts ANTI JOIN twitter USING (twitter_id)
UNION ALL SELECT 'discord_nfts', 'nft_symbol', 'reference', count(nft_symbol)
FROM discord_nfts ANTI JOIN nfts USING (nft_symbol)
UNION ALL SELECT 'twitter_nfts', 'nft_symbol', 'reference', count(nft_symbol)
FROM twitter_nfts ANTI JOIN nfts USING (nft_symbol)
UNION ALL SELECT 'nft_market', 'nft_symbol', 'reference', count(nft_symbol)
FROM nft_market ANTI JOIN nfts USING (nft_symbol)
UNION ALL SELECT 'nft_activity', 'nft_symbol', 'reference', count(nft_symbol)
FROM nft_activity ANTI JOIN nfts USING (nft_symbol)
UNION ALL SELECT 'nfts', 'mint_marketplace_id', 'reference', count(mint_marketplace_id)
FROM nfts ANTI JOIN marketplaces ON mint_marketplace_id = marketplace_id
