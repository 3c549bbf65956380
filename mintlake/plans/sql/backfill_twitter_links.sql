-- uses: proposed_links
SELECT account_id AS twitter_id, nft_symbol FROM proposed_links WHERE network = 'twitter'
