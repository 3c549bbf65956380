-- uses: catalogue_elements
WITH founders AS (
    SELECT * FROM catalogue_elements ANTI JOIN nfts USING (nft_symbol)
    WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY nft_symbol ORDER BY run_id, seq, position) = 1
), names AS (
    SELECT nft_symbol, name FROM nfts UNION SELECT nft_symbol, name FROM founders
)
SELECT seq, position, feed, nft_symbol, name, 'incomplete' AS reason
FROM catalogue_elements
WHERE NOT is_complete
UNION ALL
SELECT seq, position, feed, nft_symbol, name, 'name_mismatch'
FROM catalogue_elements
ANTI JOIN names USING (nft_symbol, name)
ANTI JOIN founders USING (seq, position)
WHERE is_complete AND nft_symbol IS NOT NULL
