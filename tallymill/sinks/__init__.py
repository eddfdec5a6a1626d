"""Writers that never overwrite existing data and are safe to retry after a failure."""
