"""Analyses of tweets by author, location, cohort and hashtag."""
