"""DataFrame-to-DataFrame operators: staging, enrichment, reports and data checks."""
