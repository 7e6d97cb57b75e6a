"""Structured Streaming jobs over beacons, events and metrics."""
