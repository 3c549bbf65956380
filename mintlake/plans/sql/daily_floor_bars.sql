-- uses: floors
WITH bars AS (
    SELECT nft_symbol, (created_at AT TIME ZONE 'UTC')::DATE AS day,
        count(*) AS samples,
        first(coins ORDER BY created_at, seq) AS open_price,
        max(coins) AS high_price,
        min(coins) AS low_price,
        last(coins ORDER BY created_at, seq) AS close_price
    FROM floors
    GROUP BY ALL
)
SELECT *, close_price / lag(close_price) OVER (PARTITION BY nft_symbol ORDER BY day) AS close_ratio
FROM bars
