-- uses: social_links
WITH RECURSIVE accounts AS (
    SELECT 'discord' AS network, discord_id AS account_id, nft_symbol, NULL::TEXT AS remote_id
    FROM discord
    UNION ALL SELECT 'twitter', twitter_id, nft_symbol, remote_id FROM twitter
), ties AS (
    SELECT network, a.account_id AS here, b.account_id AS there
    FROM accounts AS a JOIN accounts AS b USING (network)
    WHERE a.nft_symbol = b.nft_symbol OR a.remote_id = b.remote_id
), reachable AS (
    SELECT network, account_id, account_id AS here FROM accounts
    UNION
    SELECT network, account_id, there FROM reachable JOIN ties USING (network, here)
), kept AS (
    SELECT network, account_id, min(here) AS kept_id FROM reachable GROUP BY ALL
), moved_links AS (
    SELECT DISTINCT network, kept_id, nft_symbol
    FROM social_links JOIN kept USING (network, account_id)
), moved_snapshots AS (
    FROM (
        SELECT 'discord' AS network, discord_id AS account_id FROM discord_stats
        UNION ALL SELECT 'twitter', twitter_id FROM twitter_stats
    ) JOIN kept USING (network, account_id)
)
SELECT network, account_id, nft_symbol, kept_id,
    (SELECT count(*) FROM moved_links WHERE network = a.network AND kept_id = a.account_id)
        AS links,
    (SELECT count(*) FROM moved_snapshots WHERE network = a.network AND kept_id = a.account_id)
        AS snapshots
FROM accounts AS a JOIN kept USING (network, account_id)
