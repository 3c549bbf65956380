-- uses: checked_responses
SELECT run_id, seq, fetched_at, nft_symbol,
    document ->> '$[0].id' AS remote_id,
    document ->> '$[0].screen_name' AS screen_name,
    document ->> '$[0].name' AS name,
    try_cast(document ->> '$[0].protected' AS BOOLEAN) AS protected,
    try_cast(document ->> '$[0].age_gated' AS BOOLEAN) AS age_gated,
    try_cast(document ->> '$[0].followers_count' AS BIGINT) AS followers_count,
    document ->> '$[0].formatted_followers_count' AS formatted_followers_count,
    coalesce(failure, if(json_array_length(document) = 0, 'no_profile', NULL)) AS reason
FROM checked_responses
WHERE feed = 'twitter'
