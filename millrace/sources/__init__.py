"""Data sources and storage: input tables, topics, log files, databases and result tables."""
