"""Watermarked streaming jobs that emit each result once, as soon as its window closes."""
