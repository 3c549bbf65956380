-- uses: sales
SELECT nft_symbol,
    row_number() OVER (PARTITION BY nft_symbol ORDER BY price DESC, activity_id)::INT AS place,
    activity_id, token_mint, buyer, price, sold_at
FROM sales
WHERE price IS NOT NULL
QUALIFY place <= 3
