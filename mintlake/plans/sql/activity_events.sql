-- uses: array_elements
SELECT seq, position,
    element ->> '$.signature' AS signature,
    element ->> '$.type' AS type,
    element ->> '$.source' AS source,
    element ->> '$.tokenMint' AS token_mint,
    element ->> '$.collection' AS nft_symbol,
    try_cast(element ->> '$.slot' AS BIGINT) AS slot,
    try_cast(element ->> '$.blockTime' AS BIGINT) AS blocktime,
    nullif(element ->> '$.buyer', '') AS buyer,
    nullif(element ->> '$.buyerReferral', '') AS buyer_referral,
    nullif(element ->> '$.seller', '') AS seller,
    nullif(element ->> '$.sellerReferral', '') AS seller_referral,
    try_cast(element ->> '$.price' AS DECIMAL(28, 9)) AS price,
    fetched_at
FROM array_elements
WHERE feed = 'activity'
