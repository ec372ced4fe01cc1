"""Structured Streaming jobs. Each processes all available data, stops, and returns its table.

A job restarted on the same warehouse resumes from its checkpoint. No job uses a watermark because
backfills are routine and late-arriving rows must never be dropped.
"""
