"""Catalogue and log search jobs that evaluate a table of saved searches in bulk."""
