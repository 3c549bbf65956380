-- uses: social_counts
WITH gaps AS (
    SELECT *,
        epoch_us(lead(created_at) OVER (PARTITION BY network, account_id ORDER BY created_at))
            - epoch_us(created_at) AS micros
    FROM (SELECT DISTINCT network, account_id, created_at FROM social_counts)
    WHERE created_at IS NOT NULL
)
SELECT network, account_id,
    count(*) AS sample_times,
    count(*) FILTER (micros > 3 * 3600e6) AS late_gaps,
    max(micros) / 3600e6 AS longest_gap_hours,
    first(created_at ORDER BY micros DESC, created_at) FILTER (micros > 0) AS longest_gap_start
FROM gaps
GROUP BY ALL
