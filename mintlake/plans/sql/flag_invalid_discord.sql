-- uses: discord_invites
WITH against AS (
    SELECT nft_symbol, status FROM discord_invites AS i
    WHERE reason IS NOT NULL OR (SELECT count(*) FROM discord WHERE nft_symbol = i.nft_symbol) > 1
)
SELECT nft_id, nft_symbol,
    n.discord_invalid OR EXISTS (FROM against WHERE nft_symbol = n.nft_symbol) AS discord_invalid,
    n.discord_invalid OR EXISTS (
        FROM against
        WHERE nft_symbol = n.nft_symbol AND status != 429 AND status NOT BETWEEN 500 AND 599
    ) AS lenient_invalid
FROM nfts AS n
