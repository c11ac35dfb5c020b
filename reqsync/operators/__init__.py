"""DataFrame operators: reconciliation, enrichment, name resolution and quality checks."""
