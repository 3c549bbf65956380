-- The test of the day says nothing new, but lets Spark skip the folders of all older days.
SELECT nft_symbol, discord
FROM discord_eligible
LEFT ANTI JOIN (
    SELECT DISTINCT nft_symbol FROM discord_stats_by_day
    WHERE (created_at IS NULL OR created_at > report_time - INTERVAL 3 HOURS) AND (
        day IS NULL OR unix_date(day) + 1 > unix_seconds(report_time - INTERVAL 3 HOURS) / 86400
    )
) USING (nft_symbol)
