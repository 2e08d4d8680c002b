"""The keyed table, the landing replay, and the jobs over landed data."""
