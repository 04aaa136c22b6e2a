"""Funds and their terms, which arrive as a series of full snapshots."""
