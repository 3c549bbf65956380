-- uses: activity_events
WITH compared AS (
    SELECT activity_id, a.nft_symbol, r.run_id, seq, position,
        unnest([
            'source', 'token_mint', 'slot', 'blocktime',
            'buyer', 'buyer_referral', 'seller', 'seller_referral', 'price'
        ]) AS field,
        unnest([
            a.source, a.token_mint, a.slot::TEXT, a.blocktime::TEXT,
            a.buyer, a.buyer_referral, a.seller, a.seller_referral, a.price::TEXT
        ]) AS stored_value,
        unnest([
            nullif(e.source, 'undefined'), e.token_mint, e.slot::TEXT, e.blocktime::TEXT,
            e.buyer, e.buyer_referral, e.seller, e.seller_referral, e.price::TEXT
        ]) AS feed_value
    FROM nft_activity AS a
    JOIN activity_events AS e USING (nft_symbol, signature, type)
    JOIN responses AS r USING (seq)
)
SELECT activity_id, nft_symbol, field, stored_value, feed_value, seq,
    field = 'source' AND coalesce(stored_value, 'undefined') = 'undefined' AS repaired
FROM compared
WHERE feed_value IS NOT NULL
QUALIFY feed_value IS DISTINCT FROM stored_value AND row_number() OVER (
    PARTITION BY activity_id, field ORDER BY run_id DESC, seq DESC, position DESC
) = 1
