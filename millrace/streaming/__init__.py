"""Structured Streaming: incremental table maintenance with unbounded lateness, and watermarked operators."""
