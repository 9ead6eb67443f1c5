"""Table writers: partitioned overwrites, key-based upserts and wide projections."""
