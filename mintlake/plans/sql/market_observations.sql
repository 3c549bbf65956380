-- uses: checked_responses
SELECT run_id, seq, fetched_at, nft_symbol,
    nullif(try_cast(document ->> '$.floorPrice' AS DECIMAL(28, 9)), 0) AS floor_price,
    nullif(try_cast(document ->> '$.listedCount' AS BIGINT), 0) AS listed_count,
    nullif(try_cast(document ->> '$.avgPrice24hr' AS DECIMAL(28, 9)), 0) AS average_24h_price,
    nullif(try_cast(document ->> '$.volumeAll' AS DECIMAL(28, 9)), 0) AS total_volume,
    failure AS reason
FROM checked_responses
WHERE feed = 'market'
