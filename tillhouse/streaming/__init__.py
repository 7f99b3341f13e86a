"""Structured Streaming jobs. Each call processes the data that arrived since the previous call and then returns."""
