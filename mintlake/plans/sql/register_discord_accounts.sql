-- uses: discord_invites
WITH firsts AS (
    FROM discord_invites SEMI JOIN nfts USING (nft_symbol) ANTI JOIN discord USING (nft_symbol)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY nft_symbol ORDER BY run_id, seq) = 1
)
SELECT
    (SELECT coalesce(max(discord_id), 0) FROM discord)
        + row_number() OVER (ORDER BY run_id, seq) AS discord_id,
    nft_symbol, seq, type, expires_at, guild_id, name, splash, banner, description, icon,
    verification_level, vanity_url_code, nsfw, nsfw_level
FROM firsts
