"""End-to-end pipelines run by a scheduler: warehouse setup, the daily feed and the monthly campaign."""
