-- uses: discord_ages
SELECT nft_id, discord FROM discord_ages WHERE hours_old >= 1
