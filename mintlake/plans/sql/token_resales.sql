-- uses: token_sales
SELECT activity_id, nft_symbol, token_mint, seller AS wallet,
    lag(activity_id) OVER history AS bought_activity_id,
    blocktime - lag(blocktime) OVER history AS held_seconds,
    (price - lag(price) OVER history)::DECIMAL(38, 9) AS profit
FROM token_sales
WINDOW history AS (PARTITION BY nft_symbol, token_mint ORDER BY blocktime, activity_id)
QUALIFY seller = lag(buyer) OVER history
