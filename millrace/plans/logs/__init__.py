"""Log ingestion, log storage maintenance, and error and latency reports."""
