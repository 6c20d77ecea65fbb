"""Structured Streaming jobs: JSON message streams, stream scoring, stateful monitors and feature upkeep."""
