"""Readers for line tables and text files, and the typed views of each export."""
