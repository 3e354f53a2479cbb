"""Structured Streaming jobs. Results are independent of batch size, arrival order and restarts."""
