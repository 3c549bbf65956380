-- uses: social_counts
SELECT network, account_id,
    first(created_at ORDER BY created_at NULLS LAST, seq) AS first_at,
    first(audience ORDER BY created_at NULLS LAST, seq) AS first_count,
    last(created_at ORDER BY created_at NULLS LAST, seq) AS last_at,
    last(audience ORDER BY created_at NULLS LAST, seq) AS last_count,
    last_count - first_count AS growth,
    growth / (nullif(epoch_us(last_at) - epoch_us(first_at), 0) / 86400e6) AS growth_per_day
FROM social_counts
GROUP BY network, account_id
