-- uses: social_links, shared_discord, shared_twitter
SELECT *, false AS is_new FROM social_links
UNION ALL
SELECT *, true FROM (
    SELECT 'discord', discord_id, nft_symbol FROM shared_discord WHERE discord_id IS NOT NULL
    UNION
    SELECT 'twitter', twitter_id, nft_symbol FROM shared_twitter
    EXCEPT
    FROM social_links
)
