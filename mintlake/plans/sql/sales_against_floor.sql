-- uses: sales, floors
SELECT activity_id, s.nft_symbol, sold_at, price,
    f.created_at AS floor_at, coins AS floor_price, price / coins AS price_to_floor
FROM sales AS s
LEFT JOIN floors AS f ON f.nft_symbol = s.nft_symbol AND f.created_at <= sold_at
WHERE sold_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY f.created_at DESC, seq DESC) = 1
