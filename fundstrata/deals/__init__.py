"""Investor deal positions, sourced from a change feed of inserts, updates and deletes."""
