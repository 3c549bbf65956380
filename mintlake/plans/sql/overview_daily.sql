-- For 2024-01-01 through 2024-01-30.
-- uses: social_counts, social_links
WITH days AS (
    SELECT DATE '2024-01-01' + i::INT AS day, (day + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS midnight
    FROM range(30) AS offsets(i)
), market AS (
    FROM nft_market JOIN days ON created_at < midnight
    WHERE nft_symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nft_symbol, day ORDER BY created_at DESC, seq DESC) = 1
), audiences AS (
    FROM social_counts JOIN days ON created_at < midnight
    QUALIFY row_number() OVER (
        PARTITION BY network, account_id, day ORDER BY created_at DESC, seq DESC
    ) = 1
)
SELECT nft_symbol, day, market.created_at AS market_at,
    floor_price / 1e9 AS floor_price, listed_count, total_volume / 1e9 AS total_volume,
    max(audience) FILTER (network = 'discord') AS discord_members,
    max(audience) FILTER (network = 'twitter') AS twitter_follows
FROM market
LEFT JOIN (FROM social_links JOIN audiences USING (network, account_id)) USING (nft_symbol, day)
GROUP BY ALL
