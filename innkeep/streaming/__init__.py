"""Fact maintenance from arriving files with Structured Streaming."""
