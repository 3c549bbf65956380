-- uses: checked_responses
SELECT run_id, seq, fetched_at, nft_symbol, status,
    try_cast(document ->> '$.type' AS INT) AS type,
    try_cast(document ->> '$.expires_at' AS TIMESTAMPTZ) AS expires_at,
    try_cast(document ->> '$.guild.id' AS BIGINT) AS guild_id,
    document ->> '$.guild.name' AS name,
    document ->> '$.guild.splash' AS splash,
    document ->> '$.guild.banner' AS banner,
    document ->> '$.guild.description' AS description,
    document ->> '$.guild.icon' AS icon,
    try_cast(document ->> '$.guild.verification_level' AS INT) AS verification_level,
    document ->> '$.guild.vanity_url_code' AS vanity_url_code,
    try_cast(document ->> '$.guild.nsfw' AS BOOLEAN) AS nsfw,
    try_cast(document ->> '$.guild.nsfw_level' AS INT) AS nsfw_level,
    try_cast(document ->> '$.approximate_member_count' AS BIGINT) AS approximate_member_count,
    try_cast(document ->> '$.approximate_presence_count' AS BIGINT) AS approximate_presence_count,
    try_cast(document ->> '$.guild.premium_subscription_count' AS INT)
        AS premium_subscription_count,
    coalesce(failure, if(json_type(document, '$.guild') = 'OBJECT', NULL, 'no_guild')) AS reason
FROM checked_responses
WHERE feed = 'discord'
