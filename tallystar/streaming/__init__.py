"""Structured Streaming loads that publish exactly once across restarts."""
