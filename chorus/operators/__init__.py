"""DataFrame -> DataFrame operators: normalisation, enrichment and metrics."""
