-- uses: stale_twitter
SELECT nft_id, nft_symbol,
    list_reduce(
        [twitter, 'https://www.twitter.example/', 'https://twitter.example/'],
        lambda rest, prefix: regexp_replace(rest, prefix, '', 'l')
    ) AS handle,
    'https://cdn.twitter.example/widgets/followbutton/info.json?screen_names=' || handle AS url
FROM stale_twitter
WHERE nft_symbol != '' AND twitter != ''
