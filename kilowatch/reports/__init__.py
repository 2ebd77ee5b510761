"""DataFrame transformations that report on readings, usage windows, messages and power samples."""
