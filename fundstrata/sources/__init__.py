"""Readers and writers for input tables, delimited files, the landing zone and stored tables."""
