-- uses: sales
WITH cells AS (
    SELECT week, venue AS source,
        count(*) AS sale_count,
        count(*) FILTER (buyer_referral IS NOT NULL OR seller_referral IS NOT NULL)
            AS referred_count,
        coalesce(sum(price), 0) AS volume
    FROM (
        SELECT *, date_trunc('week', day)::DATE AS week, coalesce(source, 'undefined') AS venue
        FROM sales
        WHERE day IS NOT NULL
    )
    GROUP BY CUBE (week, venue)
    HAVING count(*) > 0
)
SELECT *,
    volume / nullif(sum(volume) FILTER (source IS NULL) OVER (PARTITION BY week), 0) AS volume_share
FROM cells
