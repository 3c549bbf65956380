SELECT nft_id,
    unnest(['market', 'activity']) AS feed,
    nft_symbol,
    'https://api.market.example/v2/collections/' || nft_symbol
        || unnest(['/stats', '/activities?offset=0&limit=500']) AS url
FROM nfts
WHERE nft_symbol != ''
