-- uses: social_urls, social_links, social_accounts
WITH known AS (
    SELECT DISTINCT *, 'stored' AS origin FROM social_links
    UNION ALL
    SELECT *, 'owner' FROM (FROM social_accounts EXCEPT FROM social_links)
), backfilled AS (
    SELECT DISTINCT network, account_id, unlinked.nft_symbol, 'backfill'
    FROM (FROM social_urls ANTI JOIN known USING (network, nft_symbol)) AS unlinked
    JOIN (FROM social_urls JOIN known USING (network, nft_symbol)) USING (network, url)
)
FROM (FROM known UNION ALL FROM backfilled) WHERE nft_symbol IS NOT NULL
