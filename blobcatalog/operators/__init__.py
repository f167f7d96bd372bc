"""Table operators: scans, selections, lookups, upserts, collapses, counters and analyzers."""
