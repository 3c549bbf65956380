-- The fetched sales with their order of arrival and the first rule that each breaks, if any.
-- uses: activity_events
WITH checked AS (
    SELECT e.*, (r.run_id, seq, position) AS arrival,
        CASE
            WHEN signature IS NULL THEN 'no_signature'
            WHEN e.nft_symbol IS NULL THEN 'no_collection'
            WHEN NOT EXISTS (FROM nfts WHERE nft_symbol = e.nft_symbol) THEN 'unknown_collection'
        END AS flaw
    FROM activity_events AS e
    JOIN responses AS r USING (seq)
    WHERE type = 'buyNow'
), stored AS (
    SELECT signature, nft_symbol FROM nft_activity WHERE type = 'buyNow'
), holders AS (
    FROM stored
    UNION
    SELECT signature, first(nft_symbol ORDER BY arrival)
    FROM checked ANTI JOIN stored USING (signature)
    WHERE flaw IS NULL
    GROUP BY signature
)
SELECT checked.*, coalesce(flaw, if(holders.signature IS NULL, 'signature_clash', NULL)) AS reason
FROM checked
LEFT JOIN holders USING (signature, nft_symbol)
