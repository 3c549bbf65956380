-- The elements of the three catalogue feeds in one layout, complete or not.
-- uses: array_elements
SELECT run_id, fetched_at, seq, position, feed,
    element ->> '$.symbol' AS nft_symbol,
    element ->> '$.name' AS name,
    element ->> '$.description' AS description,
    CASE feed
        WHEN 'drops' THEN nullif(element ->> '$.assets.profileImage', '')
        ELSE element ->> '$.image'
    END AS image,
    CASE feed
        WHEN 'drops' THEN nullif(element ->> '$.links.twitter', '')
        WHEN 'collections' THEN nullif(element ->> '$.twitter', '')
    END AS twitter,
    CASE feed
        WHEN 'drops' THEN nullif(element ->> '$.links.discord', '')
        WHEN 'collections' THEN nullif(element ->> '$.discord', '')
    END AS discord,
    CASE feed WHEN 'launchpad' THEN try_cast(element ->> '$.size' AS BIGINT) END AS mint_size,
    CASE feed
        WHEN 'launchpad' THEN try_cast(element ->> '$.price' AS DECIMAL(28, 9))
    END AS mint_price,
    CASE feed
        WHEN 'drops' THEN try_cast(element ->> '$.launchDate' AS TIMESTAMPTZ)
        WHEN 'launchpad' THEN try_cast(element ->> '$.launchDatetime' AS TIMESTAMPTZ)
    END AS mint_date,
    CASE feed
        WHEN 'drops' THEN (element ->> '$.links') IS NOT NULL
            AND (element ->> '$.assets') IS NOT NULL
        WHEN 'launchpad' THEN json_exists(element, '$.size') AND json_exists(element, '$.price')
        ELSE true
    END AS is_complete
FROM array_elements
WHERE feed IN ('drops', 'launchpad', 'collections')
