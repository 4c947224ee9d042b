"""Watermark-based incremental loads into main tables, via a JSON archive and staging."""
