-- uses: checked_responses
SELECT run_id, feed,
    count(*) AS response_count,
    count(*) FILTER (failure = 'no_answer') AS no_answer,
    count(*) FILTER (failure = 'rate_limited') AS rate_limited,
    count(*) FILTER (failure = 'http_error') AS http_errors,
    count(*) FILTER (failure = 'bad_body') AS bad_bodies,
    count(document) AS usable,
    min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at
FROM checked_responses
GROUP BY ALL
