-- The audience snapshots of both networks, repeated rows once.
SELECT 'discord' AS network, discord_id AS account_id, approximate_member_count AS audience,
    created_at, seq
FROM discord_stats
UNION
SELECT 'twitter', twitter_id, followers_count, created_at, seq FROM twitter_stats
