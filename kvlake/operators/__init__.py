"""DataFrame operators: newest row per key, duplicate checks, merging, batch decisions."""
