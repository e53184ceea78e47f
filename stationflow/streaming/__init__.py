"""Incremental loads. Each call processes data that arrived since the previous call exactly once, then returns."""
