-- uses: assemble_pages
WITH last_pages AS (
    SELECT r.run_id, r.feed, r.nft_symbol,
        coalesce(page_limit, if(r.feed = 'activity', 500, 200)) AS size,
        coalesce(page_offset, 0)::BIGINT + size AS next_offset
    FROM responses AS r
    JOIN assemble_pages AS a ON a.run_id = r.run_id AND a.feed = r.feed
        AND a.nft_symbol IS NOT DISTINCT FROM r.nft_symbol
    WHERE stop_reason = 'open'
    QUALIFY row_number() OVER (
        PARTITION BY r.run_id, r.feed, r.nft_symbol ORDER BY coalesce(page_offset, 0) DESC, seq DESC
    ) = 1
)
SELECT run_id, feed, nft_symbol, next_offset AS page_offset, size AS page_limit,
    'https://api.market.example/v2/collections'
        || if(feed = 'activity', '/' || nft_symbol || '/activities', '')
        || '?offset=' || next_offset || '&limit=' || size AS url
FROM last_pages
WHERE feed = 'collections' OR (next_offset <= 10000 AND nft_symbol != '')
