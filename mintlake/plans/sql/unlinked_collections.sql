-- uses: social_urls, social_links, social_accounts
SELECT u.*,
    EXISTS (
        FROM social_accounts WHERE network = u.network AND nft_symbol = u.nft_symbol
    ) AS owns_account,
    (
        SELECT count(DISTINCT nft_symbol) FROM social_urls
        WHERE network = u.network AND url = u.url AND nft_symbol != u.nft_symbol
    ) AS peers,
    (
        SELECT count(DISTINCT nft_symbol)
        FROM social_urls JOIN social_links USING (network, nft_symbol)
        WHERE network = u.network AND url = u.url
    ) AS linked_peers
FROM (FROM social_urls ANTI JOIN social_links USING (network, nft_symbol)) AS u
WHERE nft_symbol IS NOT NULL
