"""Structured Streaming jobs: running aggregates and merged state over file deliveries."""
