"""Geospatial jobs: coordinate parsing, proximity search, service area coverage and grid aggregation."""
