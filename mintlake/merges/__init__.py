"""DataFrame transformations that merge fetched records into the stored tables."""
