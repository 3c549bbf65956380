-- The eligible collections with the hours since their newest snapshot, as of 2024-01-31.
SELECT nft_id, nft_symbol, discord, coalesce(age, 'infinity'::DOUBLE) AS hours_old
FROM nfts
LEFT JOIN (
    SELECT nft_symbol,
        min(coalesce(epoch(DATE '2024-01-31') - epoch(created_at), 0)) / 3600 AS age
    FROM discord_stats
    GROUP BY ALL
) USING (nft_symbol)
WHERE discord IS NOT NULL AND NOT discord_invalid
