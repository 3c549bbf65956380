-- uses: checked_responses
SELECT feed, fetch_order, 'https://api.market.example' || path AS url,
    max(fetched_at) AS last_fetched_at,
    max(fetched_at) FILTER (failure IS NULL) AS last_usable_at
FROM (
    VALUES
        ('drops', 1, '/drops?limit=250&offset=0'),
        ('launchpad', 2, '/v2/launchpad/collections?offset=0&limit=200'),
        ('collections', 3, '/v2/collections?offset=0&limit=200')
) AS starts(feed, fetch_order, path)
LEFT JOIN checked_responses USING (feed)
GROUP BY ALL
