-- uses: activity_events
WITH arrived AS (
    SELECT *, [0, activity_id] AS arrival FROM nft_activity
    UNION ALL BY NAME
    SELECT e.*, [1, r.run_id, seq, position] AS arrival
    FROM activity_events AS e JOIN responses AS r USING (seq)
), counted AS (
    FROM arrived
    WHERE type IN ('list', 'delist', 'buyNow') AND signature IS NOT NULL
        AND nft_symbol IS NOT NULL AND token_mint IS NOT NULL AND blocktime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY signature, type ORDER BY arrival) = 1
), listings AS (
    FROM counted
    WHERE type = 'list'
    QUALIFY row_number() OVER (
        PARTITION BY nft_symbol, token_mint ORDER BY blocktime DESC, arrival
    ) = 1
)
SELECT nft_symbol, token_mint, signature, source, seller, price, blocktime
FROM listings AS l
WHERE NOT EXISTS (
    FROM counted
    WHERE type != 'list' AND nft_symbol = l.nft_symbol AND token_mint = l.token_mint
        AND blocktime >= l.blocktime
)
