-- The responses of successful requests whose body is JSON of the shape that the feed should have.
SELECT * EXCLUDE (body), body::JSON AS document
FROM responses
WHERE status BETWEEN 200 AND 299
    AND CASE WHEN json_valid(body) THEN json_type(body) END
        = CASE WHEN feed IN ('market', 'discord') THEN 'OBJECT' ELSE 'ARRAY' END
