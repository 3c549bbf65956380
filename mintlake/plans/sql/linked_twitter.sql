-- Each Twitter link with the followers in its account's newest snapshot.
SELECT nft_symbol, followers_count AS twitter_follows
FROM twitter_nfts
LEFT JOIN (
    FROM twitter_stats
    QUALIFY row_number() OVER (
        PARTITION BY twitter_id ORDER BY created_at DESC NULLS FIRST, seq DESC
    ) = 1
) USING (twitter_id)
