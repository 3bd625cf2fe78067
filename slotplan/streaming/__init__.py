"""Structured Streaming jobs over the eligibility change feed."""
