-- uses: social_urls, social_links
WITH RECURSIVE linked AS (
    SELECT nft_id, network, account_id FROM nfts JOIN social_links USING (nft_symbol)
), ties AS (
    SELECT a.nft_id AS here, b.nft_id AS there
    FROM social_urls AS a JOIN social_urls AS b USING (network, url)
    WHERE url NOT IN ('', 'undefined')
    UNION
    SELECT a.nft_id, b.nft_id FROM linked AS a JOIN linked AS b USING (network, account_id)
), reachable AS (
    SELECT nft_id, nft_id AS here FROM nfts
    UNION
    SELECT nft_id, there FROM reachable JOIN ties USING (here)
)
SELECT nft_id, nft_symbol, min(here) AS umbrella_id, count(*) AS umbrella_size
FROM nfts JOIN reachable USING (nft_id)
GROUP BY ALL
