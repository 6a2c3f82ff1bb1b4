"""Structured Streaming loads of landed responses."""
