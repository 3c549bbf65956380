-- uses: token_sales
SELECT activity_id, nft_symbol, token_mint, price,
    if(buyer = seller, 'self', 'round_trip') AS reason
FROM token_sales AS s
WHERE EXISTS (
    FROM token_sales
    WHERE nft_symbol = s.nft_symbol AND token_mint = s.token_mint
        AND buyer = s.seller AND seller = s.buyer AND abs(blocktime - s.blocktime) <= 86400
)
