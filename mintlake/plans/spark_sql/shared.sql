-- A URL's collections are dealt into blocks of 100, so that its pairs are spread over the tasks.
WITH urls AS (
    SELECT {network} AS url, ceil(count(*) / 100) AS blocks FROM nfts GROUP BY url
), firsts AS (
    SELECT url, own.nft_symbol AS symbol, account.nft_symbol AS owner, {network}_id,
        explode(sequence(0, blocks - 1)) AS block
    FROM {firsts} AS own
    JOIN urls ON url = own.{network}
    {how} JOIN {network} AS account ON account.nft_symbol = own.nft_symbol
), peers AS (
    SELECT url, nft_symbol, pmod(xxhash64(nft_id), blocks) AS block
    FROM nfts JOIN urls ON url = nfts.{network}
)
SELECT /*+ MERGE(dealt) */ url AS {network}, owner AS {network}_symbol, {network}_id, nft_symbol
FROM firsts
JOIN (SELECT /*+ REPARTITION({tasks}, url, block) */ * FROM peers) AS dealt USING (url, block)
WHERE symbol != nft_symbol
