-- uses: sales
WITH days AS (
    SELECT nft_symbol, day,
        count(*) AS sale_count,
        count(DISTINCT buyer) AS buyers,
        count(DISTINCT seller) AS sellers,
        coalesce(sum(price), 0) AS volume,
        median(price::DOUBLE) AS median_price
    FROM sales
    WHERE day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (
        SELECT sum(volume) FROM days
        WHERE nft_symbol = d.nft_symbol AND day BETWEEN d.day - 6 AND d.day
    ) AS volume_7d
FROM days AS d
