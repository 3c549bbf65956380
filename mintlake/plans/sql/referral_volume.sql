-- uses: sales
SELECT referrer, side,
    count(*) AS sale_count, count(DISTINCT wallet) AS wallets, coalesce(sum(price), 0) AS volume
FROM (
    SELECT buyer_referral AS referrer, 'buyer' AS side, buyer AS wallet, price FROM sales
    UNION ALL
    SELECT seller_referral, 'seller', seller, price FROM sales
)
WHERE referrer != ''
GROUP BY ALL
