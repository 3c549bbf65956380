WITH histories AS (
    SELECT 'nft_market' AS table_name, created_at AS happened_at, seq AS id FROM nft_market
    UNION ALL SELECT 'discord_stats', created_at, seq FROM discord_stats
    UNION ALL SELECT 'twitter_stats', created_at, seq FROM twitter_stats
    UNION ALL SELECT 'nft_activity', to_timestamp(blocktime), activity_id FROM nft_activity
)
SELECT table_name, (happened_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM histories
GROUP BY ALL
