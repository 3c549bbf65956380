-- uses: sales, round_trip_sales
SELECT nft_symbol,
    count(*) AS sale_count,
    count(reason) AS suspect_count,
    coalesce(sum(price), 0) AS volume,
    coalesce(sum(price) FILTER (reason IS NOT NULL), 0) AS suspect_volume,
    suspect_volume / nullif(volume, 0) AS suspect_share
FROM sales
LEFT JOIN (SELECT activity_id, reason FROM round_trip_sales) USING (activity_id)
GROUP BY nft_symbol
