"""DataFrame → DataFrame operators: reports, nesting, change merging, quality checks and sync planning."""
