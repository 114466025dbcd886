"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module, and ``queries`` applies them to the tables in a data directory.
Nothing else in Millrace depends on this package. See this package's ``README.md`` for details.
"""
