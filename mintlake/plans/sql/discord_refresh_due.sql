-- uses: discord_ages
SELECT nft_symbol, discord FROM discord_ages WHERE hours_old >= 3
