"""Structured Streaming sources and per-batch jobs over folders of arriving files."""
