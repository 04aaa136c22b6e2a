"""Replication of CRM objects into version history (SCD Type 2) tables, and analyses built on them."""
