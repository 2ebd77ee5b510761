"""Structured Streaming jobs.

Each ``start_*`` function takes a source, an output directory and a ``LaunchConfig``, and returns a
``RunningJob``. The corresponding ``read_*`` function loads the output written so far.
"""
