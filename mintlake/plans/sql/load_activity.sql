-- uses: judged_sales
WITH sightings AS (
    SELECT *, count(*) OVER same_sale AS times, last(fetched_at) OVER same_sale AS last_seen
    FROM judged_sales
    WHERE reason IS NULL
    WINDOW same_sale AS (
        PARTITION BY signature, nft_symbol ORDER BY arrival
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
    )
    QUALIFY row_number() OVER same_sale = 1
)
SELECT a.* REPLACE (coalesce(last_seen, updated_at) AS updated_at)
FROM nft_activity AS a
LEFT JOIN sightings USING (signature, type, nft_symbol)
UNION ALL
SELECT
    (SELECT coalesce(max(activity_id), 0) FROM nft_activity) + row_number() OVER (ORDER BY arrival),
    signature, type, source, token_mint, nft_symbol, slot, blocktime,
    buyer, buyer_referral, seller, seller_referral, price,
    fetched_at, if(times > 1, last_seen, NULL)
FROM sightings ANTI JOIN nft_activity USING (signature, type)
