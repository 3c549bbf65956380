SELECT a.twitter, t.nft_symbol AS twitter_symbol, t.twitter_id, b.nft_symbol
FROM nfts AS a
JOIN nfts AS b ON a.twitter = b.twitter AND a.nft_symbol != b.nft_symbol
JOIN twitter AS t ON t.nft_symbol = a.nft_symbol
