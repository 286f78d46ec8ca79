"""Structured Streaming jobs over the mixed event topic and the feed tables."""
