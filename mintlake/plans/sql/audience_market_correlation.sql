-- uses: collection_profile
WITH pairs AS (
    SELECT *, unnest(['floor_price', 'listed_count', 'total_volume']) AS market_metric
    FROM unnest(['discord_members', 'discord_active', 'discord_boosts', 'twitter_follows'])
        AS metrics(audience_metric)
), figures AS (
    FROM (SELECT nft_id, COLUMNS(* EXCLUDE (nft_id, nft_symbol))::DOUBLE FROM collection_profile)
    UNPIVOT (figure FOR metric IN (COLUMNS(* EXCLUDE (nft_id))))
    WHERE figure > 0
), points AS (
    SELECT pairs.*, a.figure AS x, m.figure AS y,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    JOIN figures AS a ON a.metric = audience_metric
    JOIN figures AS m ON m.metric = market_metric AND m.nft_id = a.nft_id
    WINDOW by_x AS (PARTITION BY audience_metric, market_metric ORDER BY a.figure),
        by_y AS (PARTITION BY audience_metric, market_metric ORDER BY m.figure)
)
SELECT audience_metric, market_metric,
    count(x) AS collections,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(ln(x), ln(y)) END AS pearson_log,
    CASE WHEN pearson_log IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM pairs
LEFT JOIN points USING (audience_metric, market_metric)
GROUP BY audience_metric, market_metric
