"""Readers of the feed files and tables, and of the landing folder."""
