SELECT a.discord, d.nft_symbol AS discord_symbol, d.discord_id, b.nft_symbol
FROM nfts AS a
JOIN nfts AS b ON a.discord = b.discord AND a.nft_symbol != b.nft_symbol
LEFT JOIN discord AS d ON d.nft_symbol = a.nft_symbol
WHERE NOT a.discord_invalid
