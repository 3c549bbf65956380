-- uses: discord_invites, register_discord_accounts
WITH used_ids AS (
    SELECT discord_id FROM discord
    UNION SELECT discord_id FROM discord_nfts
    UNION SELECT discord_id FROM discord_stats
), accounts AS (
    SELECT nft_symbol, discord_id, guild_id, false AS new_account FROM discord
    QUALIFY count(*) OVER (PARTITION BY nft_symbol) = 1
    UNION ALL
    SELECT nft_symbol,
        (SELECT coalesce(max(discord_id), 0) FROM used_ids)
            + row_number() OVER (ORDER BY discord_id),
        guild_id, true
    FROM register_discord_accounts
)
SELECT seq, nft_symbol, discord_id, accounts.guild_id, new_account, approximate_member_count,
    approximate_presence_count, premium_subscription_count, fetched_at AS created_at
FROM discord_invites SEMI JOIN nfts USING (nft_symbol) JOIN accounts USING (nft_symbol)
WHERE reason IS NULL
