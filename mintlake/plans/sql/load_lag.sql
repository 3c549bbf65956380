-- uses: sales
SELECT day,
    count(*) AS sale_count,
    count(*) FILTER (lag_hours > 24) AS over_a_day,
    count(*) FILTER (lag_hours > 168) AS over_a_week,
    avg(lag_hours) AS mean_lag_hours,
    max(lag_hours) AS longest_lag_hours
FROM (SELECT day, (epoch(created_at) - blocktime) / 3600 AS lag_hours FROM sales)
WHERE lag_hours IS NOT NULL
GROUP BY ALL
