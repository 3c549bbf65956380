-- uses: discord_invites, twitter_profiles
WITH fetched AS (
    SELECT 'discord' AS network, nft_symbol, run_id, seq,
        unnest(['guild_id', 'name']) AS field, unnest([guild_id::VARCHAR, name]) AS feed_value
    FROM discord_invites
    UNION ALL
    SELECT 'twitter', nft_symbol, run_id, seq,
        unnest(['remote_id', 'screen_name', 'name']), unnest([remote_id, screen_name, name])
    FROM twitter_profiles
), latest AS (
    FROM fetched
    WHERE feed_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network, nft_symbol, field ORDER BY run_id DESC, seq DESC
    ) = 1
), kept AS (
    SELECT 'discord' AS network, discord_id AS account_id, nft_symbol,
        unnest(['guild_id', 'name']) AS field, unnest([guild_id::VARCHAR, name]) AS stored_value
    FROM discord
    UNION ALL
    SELECT 'twitter', twitter_id, nft_symbol,
        unnest(['remote_id', 'screen_name', 'name']), unnest([remote_id, screen_name, name])
    FROM twitter
)
SELECT kept.*, feed_value, seq
FROM kept JOIN latest USING (network, nft_symbol, field)
WHERE stored_value != feed_value
