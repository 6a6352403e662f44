"""DataFrame operators: enrichment, ordered scans, rollups and reports."""
