-- The completed sales, with their time and UTC day.
SELECT *, to_timestamp(blocktime) AS sold_at, make_timestamp(blocktime * 1000000)::DATE AS day
FROM nft_activity
WHERE type = 'buyNow' AND buyer IS NOT NULL AND seller IS NOT NULL
