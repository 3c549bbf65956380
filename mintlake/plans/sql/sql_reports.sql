-- uses: collection_overview, sales_leaderboard, discord_refresh_due, twitter_refresh_due
-- uses: discords_pending_update, shared_discord, shared_twitter
-- uses: backfill_discord_links, backfill_twitter_links
SELECT 'nfts' AS name, count(*) AS row_count FROM nfts
UNION ALL SELECT 'nft_market', count(*) FROM nft_market
UNION ALL SELECT 'nft_activity', count(*) FROM nft_activity
UNION ALL SELECT 'discord', count(*) FROM discord
UNION ALL SELECT 'discord_stats', count(*) FROM discord_stats
UNION ALL SELECT 'discord_nfts', count(*) FROM discord_nfts
UNION ALL SELECT 'twitter', count(*) FROM twitter
UNION ALL SELECT 'twitter_stats', count(*) FROM twitter_stats
UNION ALL SELECT 'twitter_nfts', count(*) FROM twitter_nfts
UNION ALL SELECT 'collection_overview', count(*) FROM collection_overview
UNION ALL SELECT 'sales_leaderboard', count(*) FROM sales_leaderboard
UNION ALL SELECT 'discord_refresh_due', count(*) FROM discord_refresh_due
UNION ALL SELECT 'twitter_refresh_due', count(*) FROM twitter_refresh_due
UNION ALL SELECT 'discords_pending_update', count(*) FROM discords_pending_update
UNION ALL SELECT 'shared_discord', count(*) FROM shared_discord
UNION ALL SELECT 'shared_twitter', count(*) FROM shared_twitter
UNION ALL SELECT 'backfill_discord_links', count(*) FROM backfill_discord_links
UNION ALL SELECT 'backfill_twitter_links', count(*) FROM backfill_twitter_links
