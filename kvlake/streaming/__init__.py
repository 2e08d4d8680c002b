"""Structured Streaming appliers that keep keyed and keyless tables current."""
