WITH snapshots AS (
    SELECT 'market' AS feed, nft_symbol, created_at, seq FROM nft_market
    UNION SELECT 'discord', nft_symbol, created_at, seq FROM discord_stats
    UNION SELECT 'twitter', nft_symbol, created_at, seq
    FROM twitter_stats JOIN twitter USING (twitter_id)
)
SELECT nft_id, nft_symbol, feed,
    count(seq) AS samples,
    last(created_at ORDER BY created_at NULLS LAST) AS last_at
FROM (SELECT nft_id, nft_symbol, unnest(['market', 'discord', 'twitter']) AS feed FROM nfts)
LEFT JOIN snapshots USING (nft_symbol, feed)
GROUP BY ALL
