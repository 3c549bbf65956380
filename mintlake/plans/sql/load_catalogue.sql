-- uses: merged_catalogues
SELECT * EXCLUDE (loaded) FROM merged_catalogues WHERE loaded = 'all'
