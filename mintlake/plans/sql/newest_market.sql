FROM nft_market
QUALIFY row_number() OVER (
    PARTITION BY nft_symbol ORDER BY created_at DESC NULLS FIRST, seq DESC
) = 1
