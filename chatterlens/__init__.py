"""Spark reports, tables, streaming jobs and models for tweet, profile and Q&A exports."""

__version__ = "0.1.0"
