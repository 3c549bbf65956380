-- Each URL is reduced to its accounts, and its unlinked collections are dealt into blocks of 100.
WITH members AS (
    SELECT DISTINCT nft_symbol, {network} AS url FROM nfts WHERE nft_symbol IS NOT NULL
), unlinked AS (
    SELECT * FROM members LEFT ANTI JOIN {network}_nfts USING (nft_symbol)
), urls AS (
    SELECT url, ceil(count(*) / 100) AS blocks FROM unlinked GROUP BY url
), accounts AS (
    SELECT url, {network}_id, explode(sequence(0, blocks - 1)) AS block
    FROM (SELECT DISTINCT url, {network}_id FROM members JOIN {network}_nfts USING (nft_symbol))
    JOIN urls USING (url)
), takers AS (
    SELECT url, nft_symbol, pmod(xxhash64(nft_symbol), blocks) AS block
    FROM unlinked JOIN urls USING (url)
)
SELECT /*+ MERGE(dealt) */ DISTINCT {network}_id, nft_symbol
FROM accounts
JOIN (SELECT /*+ REPARTITION({tasks}, url, block) */ * FROM takers) AS dealt USING (url, block)
-- A link without a symbol might belong to any collection, so none is certainly unlinked then.
WHERE NOT ({may_lack_symbols} AND EXISTS (SELECT * FROM {network}_nfts WHERE nft_symbol IS NULL))
