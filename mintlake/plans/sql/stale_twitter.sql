-- The collections with a URL and no fresh account of their own, as of 2024-01-31.
SELECT nft_id, nft_symbol, n.twitter
FROM nfts AS n
ANTI JOIN (
    FROM twitter JOIN twitter_stats USING (twitter_id)
    WHERE coalesce(created_at > TIMESTAMPTZ '2024-01-30 21:00:00+00', true)
) USING (nft_symbol)
WHERE n.twitter IS NOT NULL
