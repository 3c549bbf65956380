-- Every page of a paged request: why it would end the request, and whether it counts.
-- uses: sound_responses
WITH pages AS (
    SELECT r.run_id, r.feed, r.nft_symbol, seq, coalesce(r.page_offset, 0) AS page_start,
        json_array_length(s.document)::BIGINT AS records,
        CASE
            WHEN r.feed = 'activity' AND page_start > 10000 THEN 'cap'
            WHEN records IS NULL THEN 'failed'
            WHEN records < coalesce(r.page_limit, if(r.feed = 'activity', 500, 200)) THEN 'short'
        END AS stop
    FROM responses AS r
    LEFT JOIN sound_responses AS s USING (seq)
    WHERE r.feed IN ('collections', 'activity')
)
SELECT *,
    count(stop) OVER (
        PARTITION BY run_id, feed, nft_symbol ORDER BY page_start, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0 AS reached,
    reached AND coalesce(stop, 'short') = 'short' AS taken
FROM pages
