-- Each Discord link with the figures of its account's newest snapshot.
SELECT l.nft_symbol,
    approximate_member_count AS discord_members,
    approximate_presence_count AS discord_active,
    premium_subscription_count AS discord_boosts
FROM discord_nfts AS l
LEFT JOIN (
    FROM discord_stats
    QUALIFY row_number() OVER (
        PARTITION BY discord_id ORDER BY created_at DESC NULLS FIRST, seq DESC
    ) = 1
) USING (discord_id)
