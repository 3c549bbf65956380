-- uses: walked_pages
SELECT run_id, feed, nft_symbol,
    count(*) AS pages_landed,
    count(*) FILTER (taken) AS pages_taken,
    coalesce(sum(records) FILTER (taken), 0)::BIGINT AS records,
    coalesce(min(stop) FILTER (reached), 'open') AS stop_reason
FROM walked_pages
GROUP BY ALL
