-- uses: collection_categories, newest_market
SELECT category,
    count(*) AS collections,
    count(total_volume) AS with_volume,
    sum(total_volume) / 1e9 AS total_volume
FROM collection_categories
LEFT JOIN newest_market USING (nft_symbol)
GROUP BY ALL
