"""Readers for the feed's tables and its landing folder."""
