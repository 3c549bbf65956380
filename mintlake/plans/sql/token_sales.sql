-- The completed sales of a known token at a known time.
-- uses: sales
FROM sales WHERE token_mint IS NOT NULL AND blocktime IS NOT NULL
