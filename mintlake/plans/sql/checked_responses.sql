-- All responses, each with its parsed body or the way in which it failed.
-- uses: sound_responses
SELECT * EXCLUDE (body),
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_body'
    END AS failure
FROM responses
LEFT JOIN (SELECT seq, document FROM sound_responses) USING (seq)
