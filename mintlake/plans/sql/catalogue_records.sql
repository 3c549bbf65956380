-- uses: catalogue_elements
SELECT * EXCLUDE (run_id, fetched_at, is_complete) FROM catalogue_elements WHERE is_complete
