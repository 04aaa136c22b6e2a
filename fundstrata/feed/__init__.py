"""The market data feed: endpoint registry, extraction, bronze tables, history and monitoring."""
