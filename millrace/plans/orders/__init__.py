"""Order lifecycle jobs: ingestion and routing, enrichment, and views built from order events."""
