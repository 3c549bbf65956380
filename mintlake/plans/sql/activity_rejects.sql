-- uses: judged_sales
SELECT seq, position, signature, nft_symbol, reason FROM judged_sales WHERE reason IS NOT NULL
