"""Structured Streaming jobs: replay, live parsing, late-reading pivot, rolling windows, live advice."""
