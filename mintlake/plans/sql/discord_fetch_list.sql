-- uses: discord_ages
SELECT nft_id, nft_symbol,
    list_reduce(
        [
            discord,
            'https://dsc.example/invite/',
            'https://www.dsc.example/invite/',
            'https://www.discord.example/invite/',
            'https://discord.example/invite/',
            'https://www.dsc.example/',
            'https://www.discord.example/',
            'https://discord.example/',
            'https://dsc.example/'
        ],
        lambda rest, prefix: regexp_replace(rest, prefix, '', 'l')
    ) AS invite_code,
    'https://discord.example/api/v8/invites/' || invite_code || '?with_counts=true' AS url
FROM discord_ages
WHERE hours_old >= 3 AND nft_symbol != '' AND discord NOT IN ('', 'undefined')
