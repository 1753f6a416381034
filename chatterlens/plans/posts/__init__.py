"""Analyses of the Q&A site's users and threads."""
