"""Sinks for reports, typed tables, transactional stores and intermediate results."""
