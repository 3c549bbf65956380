-- The test of the day says nothing new, but lets Spark skip the folders of all older days.
SELECT nft_id, discord
FROM discord_eligible
LEFT ANTI JOIN (
    SELECT DISTINCT nft_symbol FROM discord_stats_by_day
    WHERE (created_at IS NULL OR created_at > {as_of} - INTERVAL 1 HOUR)
        AND (day IS NULL OR unix_date(day) + 1 > unix_seconds({as_of} - INTERVAL 1 HOUR) / 86400)
) USING (nft_symbol)
