-- uses: newest_market
SELECT mint_marketplace_id,
    date_trunc('month', mint_date AT TIME ZONE 'UTC')::DATE AS mint_month,
    marketplaces.name AS marketplace,
    count(*) AS collections,
    count(*) FILTER (floor_price < mint_price * 1000000000) AS below_mint,
    median(floor_price / 1e9 / mint_price) AS median_multiple
FROM nfts
JOIN newest_market USING (nft_symbol)
LEFT JOIN marketplaces ON marketplace_id = mint_marketplace_id
WHERE mint_price > 0 AND floor_price > 0
GROUP BY ALL
