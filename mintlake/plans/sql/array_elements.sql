-- The elements of the array bodies that count.
-- uses: sound_responses, walked_pages
SELECT run_id, seq, feed, fetched_at,
    (generate_subscripts(json_extract(document, '$[*]'), 1) - 1)::INT AS position,
    unnest(json_extract(document, '$[*]')) AS element
FROM sound_responses
WHERE seq NOT IN (SELECT seq FROM walked_pages WHERE NOT taken)
