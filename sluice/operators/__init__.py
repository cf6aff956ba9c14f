"""DataFrame -> DataFrame steps of the ingestion and enrichment jobs."""
