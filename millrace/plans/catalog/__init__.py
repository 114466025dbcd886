"""Product catalogue jobs: writes, replication and statistics."""
