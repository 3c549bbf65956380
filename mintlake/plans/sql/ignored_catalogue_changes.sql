-- uses: catalogue_elements
WITH offered AS (
    FROM catalogue_elements
    UNPIVOT (feed_value FOR field IN (name, description, image, twitter, discord))
    WHERE is_complete
    QUALIFY row_number() OVER (
        PARTITION BY nft_symbol, field ORDER BY run_id DESC, seq DESC, position DESC
    ) = 1
), kept AS (
    FROM nfts UNPIVOT (stored_value FOR field IN (name, description, image, twitter, discord))
)
SELECT nft_id, nft_symbol, field, stored_value, feed_value, seq
FROM kept JOIN offered USING (nft_symbol, field)
WHERE stored_value != feed_value
