-- uses: added_market_snapshots
SELECT * FROM nft_market UNION ALL SELECT * FROM added_market_snapshots
