"""Idempotent batch jobs that rebuild, merge, repair and load stored results."""
