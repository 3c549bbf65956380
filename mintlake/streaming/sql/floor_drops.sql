-- Floors at most 0.8 times the previous one, among snapshots later than all that came before.
-- uses: floors
WITH accepted AS (
    FROM floors AS f
    WHERE NOT EXISTS (
        FROM floors WHERE nft_symbol = f.nft_symbol AND seq < f.seq AND created_at >= f.created_at
    )
)
SELECT seq, nft_symbol, created_at,
    lag(created_at) OVER arrival AS previous_at,
    coins AS floor_price,
    lag(coins) OVER arrival AS previous_floor
FROM accepted
WINDOW arrival AS (PARTITION BY nft_symbol ORDER BY seq)
QUALIFY base_units <= 0.8 * lag(base_units) OVER arrival
