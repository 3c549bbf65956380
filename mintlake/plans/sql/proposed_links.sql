-- For each unlinked collection, the accounts linked to another collection with its URL.
-- uses: social_urls, social_links
SELECT DISTINCT network, account_id, unlinked.nft_symbol
FROM (FROM social_urls ANTI JOIN social_links USING (network, nft_symbol)) AS unlinked
JOIN (FROM social_urls JOIN social_links USING (network, nft_symbol)) USING (network, url)
WHERE unlinked.nft_symbol IS NOT NULL
