-- uses: array_elements
WITH last_lists AS (
    SELECT element ->> '$.symbol' AS nft_symbol, element ->> '$.categories[*]' AS names
    FROM array_elements
    WHERE feed = 'collections' AND json_type(element, '$.categories') = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY nft_symbol ORDER BY run_id DESC, seq DESC, position DESC
    ) = 1
)
SELECT DISTINCT *
FROM (SELECT nft_symbol, lower(trim(unnest(names), ' ')) AS category FROM last_lists)
WHERE nft_symbol IS NOT NULL AND category != ''
