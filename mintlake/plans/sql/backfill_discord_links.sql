-- uses: proposed_links
SELECT account_id AS discord_id, nft_symbol
FROM proposed_links
WHERE network = 'discord' AND NOT EXISTS (FROM discord_nfts AS l WHERE l.nft_symbol IS NULL)
