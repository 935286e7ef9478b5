"""Structured Streaming jobs: running counters, current-state tables, tails, archives and replicas."""
