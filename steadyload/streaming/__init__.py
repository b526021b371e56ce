"""Structured Streaming versions of the feed loads and checks."""
