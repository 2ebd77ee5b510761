"""Column expressions for timestamps, numbers and message payloads."""
