-- uses: latest_market, linked_discord, linked_twitter
SELECT nft_id, nft_symbol, mint_size, mint_price, floor_price, listed_count, total_volume,
    max(discord_members) AS discord_members,
    max(discord_active) AS discord_active,
    max(discord_boosts) AS discord_boosts,
    max(twitter_follows) AS twitter_follows
FROM nfts
LEFT JOIN latest_market USING (nft_symbol)
LEFT JOIN linked_discord USING (nft_symbol)
LEFT JOIN linked_twitter USING (nft_symbol)
GROUP BY ALL
