-- uses: token_sales
WITH tokens AS (
    SELECT nft_symbol, token_mint, last(buyer ORDER BY blocktime, activity_id) AS holder
    FROM token_sales
    GROUP BY ALL
), holdings AS (
    SELECT nft_symbol, holder, count(*) AS held,
        held / sum(held) OVER (PARTITION BY nft_symbol) AS share,
        row_number() OVER (PARTITION BY nft_symbol ORDER BY held DESC, holder) AS place
    FROM tokens
    GROUP BY nft_symbol, holder
)
SELECT nft_symbol,
    sum(held)::BIGINT AS tokens,
    count(*) AS holders,
    arg_min(holder, place) AS top_holder,
    sum(share) FILTER (place <= 10) AS top10_share,
    sum(share * share) AS concentration
FROM holdings
GROUP BY ALL
