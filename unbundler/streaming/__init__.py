"""Structured Streaming versions of the breakout and its arrival reports."""
