-- uses: sales
WITH RECURSIVE partners AS (
    SELECT DISTINCT a.buyer AS here, a.seller AS there
    FROM sales AS a JOIN sales AS b USING (nft_symbol, token_mint)
    WHERE a.buyer = b.seller AND a.seller = b.buyer AND a.buyer != a.seller
), reachable AS (
    SELECT here AS wallet, here FROM partners
    UNION
    SELECT wallet, there FROM reachable JOIN partners USING (here)
), members AS (
    SELECT wallet, min(here) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY wallet
), trade AS (
    SELECT b.ring_id, count(*) AS ring_sales, coalesce(sum(price), 0) AS ring_volume
    FROM sales
    JOIN members AS b ON b.wallet = buyer
    JOIN members AS s ON s.wallet = seller AND s.ring_id = b.ring_id
    GROUP BY ALL
)
FROM members JOIN trade USING (ring_id)
