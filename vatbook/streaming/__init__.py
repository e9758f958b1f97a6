"""Streaming jobs: closes and master updates as inputs arrive."""
