"""Data sources: topics, stored tables, logger uploads and synthetic load."""
