"""Mention and reply graphs built from tweets."""
