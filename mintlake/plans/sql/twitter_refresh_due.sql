-- uses: stale_twitter
SELECT nft_symbol, twitter FROM stale_twitter
