-- The test of the day says nothing new, but lets Spark skip the folders of all older days.
SELECT nft_symbol, nfts.twitter
FROM nfts
LEFT ANTI JOIN (
    SELECT nft_symbol FROM twitter LEFT SEMI JOIN (
        SELECT DISTINCT twitter_id FROM twitter_stats_by_day
        WHERE (created_at IS NULL OR created_at > report_time - INTERVAL 3 HOURS) AND (
            day IS NULL OR unix_date(day) + 1 > unix_seconds(report_time - INTERVAL 3 HOURS) / 86400
        )
    ) USING (twitter_id)
) USING (nft_symbol)
WHERE nfts.twitter IS NOT NULL
