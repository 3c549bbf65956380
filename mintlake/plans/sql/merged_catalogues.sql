-- The catalogue after loading each feed alone, and after loading 'all' three.
-- uses: catalogue_elements
WITH records AS (
    SELECT *, unnest([feed, 'all']) AS loaded, (run_id, seq, position) AS arrival
    FROM catalogue_elements
    WHERE is_complete
), founders AS (
    SELECT * FROM records ANTI JOIN nfts USING (nft_symbol)
    QUALIFY nft_symbol IS NULL
        OR row_number() OVER (PARTITION BY loaded, nft_symbol ORDER BY arrival) = 1
), collections AS (
    SELECT *, unnest(['drops', 'launchpad', 'collections', 'all']) AS loaded FROM nfts
    UNION ALL BY NAME
    SELECT *, fetched_at AS created_at, false AS discord_invalid,
        (SELECT coalesce(max(nft_id), 0) FROM nfts)
            + row_number() OVER (PARTITION BY loaded ORDER BY arrival) AS nft_id
    FROM founders
)
SELECT c.loaded, c.nft_id, c.nft_symbol, c.name, c.description, c.image,
    coalesce(min(c.twitter), any_value(r.twitter ORDER BY r.arrival)) AS twitter,
    coalesce(min(c.discord), any_value(r.discord ORDER BY r.arrival)) AS discord,
    coalesce(min(c.mint_size), any_value(r.mint_size ORDER BY r.arrival)) AS mint_size,
    coalesce(min(c.mint_price), any_value(r.mint_price ORDER BY r.arrival)) AS mint_price,
    coalesce(min(c.mint_date), any_value(r.mint_date ORDER BY r.arrival)) AS mint_date,
    c.created_at, c.discord_invalid
FROM collections AS c
LEFT JOIN records AS r USING (loaded, nft_symbol, name)
GROUP BY ALL
